SELECT post_id, entity, text, sentiment, score,
    min(scraped_utc) OVER post AS first_scraped_at, scraped_utc AS last_scraped_at
FROM post_rows JOIN text_scores USING (text)
WHERE platform = 'twitter' AND post_id IS NOT NULL AND entity IS NOT NULL
WINDOW post AS (PARTITION BY post_id, entity)
QUALIFY row_number() OVER (post ORDER BY scraped_at DESC, text DESC) = 1
