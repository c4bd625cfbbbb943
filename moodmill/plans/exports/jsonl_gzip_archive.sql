WITH archives AS (
    SELECT platform, unnest(['earlier', 'quarter', 'later']) AS slice_name
    FROM (SELECT unnest(['facebook', 'twitter', 'tiktok', 'instagram']) AS platform)
),
sliced AS (
    SELECT *, CASE WHEN scraped_utc < TIMESTAMP '2024-01-01' THEN 'earlier'
        WHEN scraped_utc < TIMESTAMP '2024-04-01' THEN 'quarter' ELSE 'later' END AS slice_name
    FROM post_rows
)
SELECT platform, slice_name, count(scraped_at) > 0 AS has_files, count(scraped_at) AS records,
    count(scraped_at) - count(text) AS null_texts, CAST(coalesce(sum(strlen(text)), 0) AS BIGINT) AS text_bytes
FROM archives LEFT JOIN sliced USING (platform, slice_name)
GROUP BY ALL
