WITH partners AS (
    SELECT request_id, attempt, tidy_sentiment FROM answers WHERE is_extracted
    QUALIFY row_number() OVER (PARTITION BY request_id, attempt ORDER BY call_id DESC) = 1
),
prose AS (
    SELECT *, regexp_extract(reply, '-?[0-9]+([.,][0-9]+)?%?') AS number,
        coalesce(lower(list_filter(
            regexp_extract_all(reply, '\p{L}+'), lambda run: lower(run) IN ('positif', 'negatif', 'netral')
        )[1]), 'inference_error') AS sentiment
    FROM logged_calls WHERE step = 'classify' AND is_answered
)
SELECT call_id, sentiment,
    try_cast(replace(rtrim(number, '%'), ',', '.') AS DOUBLE) / if(ends_with(number, '%'), 100, 1) AS score,
    tidy_sentiment = sentiment AS agrees
FROM prose LEFT JOIN partners USING (request_id, attempt)
