SELECT platform, entity, count(*) AS rows_read,
    count(*) FILTER (text IS NULL) AS null_text,
    count(text) FILTER (NOT is_selected) AS unmatched,
    count(*) FILTER (is_selected) - count(DISTINCT record) FILTER (is_selected) AS duplicates,
    count(DISTINCT record) FILTER (is_selected) AS records,
    count(DISTINCT text) FILTER (is_selected) AS distinct_texts
FROM (
    SELECT *, text IS NOT NULL AND (platform != 'tiktok' OR names_entity) AS is_selected,
        [post_id, text, keyword, search_term, author_id] AS record
    FROM post_rows
)
GROUP BY platform, entity
