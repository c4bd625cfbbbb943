WITH timed AS (SELECT *, date_trunc('minute', requested_utc) AS minute_start FROM logged_calls),
bad AS (
    SELECT minute_start, minute_start - to_minutes(row_number() OVER (ORDER BY minute_start)) AS outage
    FROM timed GROUP BY minute_start
    HAVING count(*) >= 3 AND 4 * count(*) FILTER (is_retryable) >= count(*)
)
SELECT min(minute_start) AS started_at, max(minute_start) + INTERVAL 1 MINUTE AS ended_at, count(*) AS calls,
    count(*) FILTER (is_retryable) AS errors,
    count(DISTINCT request_id) FILTER (is_retryable) AS requests_hit
FROM timed JOIN bad USING (minute_start)
GROUP BY outage
