SELECT DISTINCT platform, post_id, text, entity, keyword, search_term, author_id
FROM scorable JOIN reporting_periods USING (entity)
WHERE post_day BETWEEN date_from AND date_to
