SELECT call_id, request_id, attempt,
    margin || 'Ektraks sentiment dan score dari text berikut' || margin || reply || margin AS prompt,
    NOT EXISTS (
        FROM logged_calls AS other
        WHERE other.is_extracted AND other.request_id = own.request_id AND other.attempt = own.attempt
    ) AS outstanding
FROM (SELECT *, chr(10) || repeat(' ', 8) AS margin FROM logged_calls) AS own
WHERE step = 'classify' AND is_answered AND reply IS NOT NULL
