SELECT call_id, window_ms, worker_id,
    count(*) OVER recent AS requests,
    count(*) FILTER (is_answered) OVER recent AS accepted,
    greatest(0, (requests - 2 * accepted) / (requests + 1)) AS probability
FROM (SELECT *, unnest([1, 60000]) AS window_ms FROM logged_calls)
WINDOW recent AS (
    PARTITION BY worker_id, window_ms ORDER BY epoch_us(requested_at)
    RANGE BETWEEN window_ms * 1000 PRECEDING AND 1 PRECEDING
)
