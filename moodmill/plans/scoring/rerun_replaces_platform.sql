SELECT DISTINCT platform, post_id, text, entity, keyword, search_term, author_id, sentiment, score
FROM scorable JOIN text_scores USING (text)
WHERE platform != 'twitter' OR EXISTS (
    FROM reporting_periods AS periods
    WHERE periods.entity = scorable.entity AND post_day BETWEEN date_from AND date_to
)
