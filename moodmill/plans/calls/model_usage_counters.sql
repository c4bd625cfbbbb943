SELECT CASE grouping(platform, call_day) WHEN 0 THEN 'day' WHEN 1 THEN 'platform' ELSE 'job' END AS grain,
    platform, call_day, count(*) AS calls,
    count(*) FILTER (is_answered) AS answered,
    count(*) FILTER (status_code = 429) AS rate_limited,
    count(*) FILTER (status_code BETWEEN 500 AND 599) AS server_errors,
    count(*) FILTER (NOT is_answered AND NOT is_retryable) AS other_errors,
    CAST(coalesce(sum(prompt_tokens), 0) + coalesce(sum(reply_tokens), 0) AS BIGINT) AS tokens,
    CAST(coalesce(sum(throttled_secs), 0) AS BIGINT) AS throttled_secs
FROM (SELECT *, CAST(requested_utc AS DATE) AS call_day FROM logged_calls)
GROUP BY ROLLUP (platform, call_day)
