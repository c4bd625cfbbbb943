WITH RECURSIVE outcomes AS (
    SELECT request_id, attempt,
        CASE WHEN is_extracted THEN 'ok' WHEN is_retryable THEN 'retryable'
            WHEN is_answered THEN 'pending' ELSE 'failed' END AS outcome
    FROM logged_calls
    QUALIFY row_number() OVER (PARTITION BY request_id, attempt ORDER BY requested_at DESC, call_id DESC) = 1
),
walk AS (
    SELECT DISTINCT request_id, 1 AS attempt FROM logged_calls
    UNION ALL
    SELECT request_id, attempt + 1 FROM walk JOIN outcomes USING (request_id, attempt)
    WHERE outcome = 'retryable' AND attempt < 6
),
ends AS (
    SELECT request_id, attempt AS attempts, coalesce(replace(outcome, 'retryable', 'exhausted'), 'pending') AS status
    FROM (SELECT request_id, max(attempt) AS attempt FROM walk GROUP BY ALL)
    LEFT JOIN outcomes USING (request_id, attempt)
)
SELECT request_id, attempts, status,
    count(*) FILTER (attempt BETWEEN 1 AND attempts) AS calls,
    count(*) FILTER (attempt NOT BETWEEN 1 AND attempts) AS surplus_calls,
    CAST(5 * (pow(2, attempts - 1) - 1) AS BIGINT) AS backoff_secs
FROM ends JOIN logged_calls USING (request_id)
GROUP BY request_id, attempts, status
