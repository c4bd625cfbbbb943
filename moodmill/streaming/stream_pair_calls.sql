SELECT opener.call_id AS classify_call_id, closer.call_id AS extract_call_id, opener.request_id, opener.attempt,
    (epoch_us(closer.requested_at) - epoch_us(opener.requested_at)) // 1000 AS gap_ms,
    closer.status_code AS extract_status
FROM logged_calls AS opener
LEFT JOIN logged_calls AS closer
    ON closer.step = 'extract' AND closer.request_id = opener.request_id AND closer.attempt = opener.attempt
    AND closer.requested_utc BETWEEN opener.requested_utc AND opener.requested_utc + INTERVAL 10 MINUTES
WHERE opener.step = 'classify' AND opener.is_answered
