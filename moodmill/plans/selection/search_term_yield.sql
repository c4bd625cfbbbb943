SELECT platform, entity, keyword, search_term, count(*) AS posts,
    count(*) FILTER (naming) AS naming_posts,
    count(*) FILTER (searches = 1) AS exclusive_posts,
    naming_posts / posts AS naming_rate
FROM (
    SELECT platform, entity, keyword, search_term, bool_or(names_entity) AS naming,
        count(*) OVER (PARTITION BY platform, entity, post_id) AS searches
    FROM post_rows WHERE post_id IS NOT NULL AND entity IS NOT NULL AND text IS NOT NULL
    GROUP BY platform, entity, keyword, search_term, post_id
)
GROUP BY platform, entity, keyword, search_term
