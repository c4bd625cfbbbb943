SELECT platform, post_id, CAST(row_number() OVER in_order AS INTEGER) AS version, text, valid_from,
    lead(valid_from) OVER in_order AS valid_to, sentiment, score, lag(sentiment) OVER in_order AS previous_sentiment
FROM (
    FROM (
        SELECT platform, post_id, scraped_utc AS valid_from, max(text) AS text
        FROM post_rows WHERE post_id IS NOT NULL AND text IS NOT NULL GROUP BY ALL
    ) QUALIFY text IS DISTINCT FROM lag(text) OVER (PARTITION BY platform, post_id ORDER BY valid_from)
) JOIN text_scores USING (text)
WINDOW in_order AS (PARTITION BY platform, post_id ORDER BY valid_from)
