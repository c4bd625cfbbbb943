WITH last_calls AS (
    SELECT post_id, if(tidy_sentiment IN ('positif', 'negatif', 'netral'), tidy_sentiment, NULL) AS from_model
    FROM answers WHERE platform = 'facebook' AND prompt_kind = 'overall' AND post_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY requested_at DESC, call_id DESC) = 1
),
last_texts AS (
    SELECT post_id, sentiment AS from_lexicon FROM post_rows JOIN text_scores USING (text)
    WHERE platform = 'facebook'
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY scraped_at DESC, text DESC) = 1
)
SELECT post_id, coalesce(from_model, from_lexicon, 'inference_error') AS sentiment,
    CASE WHEN from_model IS NOT NULL THEN 'model' WHEN from_lexicon IS NOT NULL THEN 'lexicon' ELSE 'none' END AS origin
FROM last_calls LEFT JOIN last_texts USING (post_id)
