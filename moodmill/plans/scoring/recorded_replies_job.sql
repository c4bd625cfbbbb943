SELECT records.* EXCLUDE (platform), coalesce(sentiment, 'inference_error') AS sentiment, score
FROM records LEFT JOIN (
    SELECT post_id, sentiment, score FROM answers
    WHERE platform = 'facebook' AND prompt_kind = 'overall'
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY requested_at DESC, call_id DESC) = 1
) USING (post_id)
WHERE platform = 'facebook'
