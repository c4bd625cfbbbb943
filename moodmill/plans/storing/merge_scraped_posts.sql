WITH scrapes AS (
    SELECT post_id, entity, keyword, search_term, text, author_id, scraped_utc AS scraped_at, false AS is_incoming
    FROM post_rows WHERE platform = 'twitter'
    UNION ALL
    SELECT document ->> '$.post_id', document ->> '$.entity', document ->> '$.keyword',
        document ->> '$.search_term', document ->> '$.text', document ->> '$.author.id',
        try(make_timestamp(CAST(document ->> '$.scrape_timestamp' AS BIGINT) * 1000000)), true
    FROM dump_lines
    WHERE starts_with(object_path, 'posts/twitter/') AND fits
        AND coalesce(json_type(document, '$.author.username'), 'NULL') IN ('NULL', 'VARCHAR', 'BIGINT', 'UBIGINT')
        AND coalesce(json_type(document, '$.author.followers'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
)
SELECT * EXCLUDE (is_incoming),
    CASE WHEN bool_and(is_incoming) OVER find THEN 'inserted' WHEN is_incoming THEN 'updated' ELSE 'kept' END AS outcome
FROM scrapes
WHERE post_id IS NOT NULL AND text IS NOT NULL AND scraped_at IS NOT NULL
WINDOW find AS (PARTITION BY post_id, entity, keyword, search_term)
QUALIFY row_number() OVER (find ORDER BY scraped_at DESC, is_incoming, text DESC, author_id DESC NULLS LAST) = 1
