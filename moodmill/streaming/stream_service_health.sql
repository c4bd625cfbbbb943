SELECT date_trunc('minute', requested_utc) - to_minutes(minutes_back) AS window_start, count(*) AS calls,
    count(*) FILTER (is_answered) AS accepted,
    count(*) FILTER (is_retryable) AS retryable,
    CAST(sum(throttled_secs) AS BIGINT) AS throttled_secs,
    greatest(0, (calls - 2 * accepted) / (calls + 1)) AS probability
FROM (SELECT *, unnest(range(5)) AS minutes_back FROM logged_calls)
GROUP BY window_start
