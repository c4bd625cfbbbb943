SELECT call_id, request_id, coalesce(answers.sentiment, 'inference_error') AS sentiment, score,
    CASE WHEN NOT is_answered THEN 'call_failed' WHEN document IS NULL THEN 'unparsable'
        WHEN answers.sentiment IS NULL OR score IS NULL THEN 'incomplete' ELSE 'ok' END AS status
FROM answers WHERE step = 'extract'
