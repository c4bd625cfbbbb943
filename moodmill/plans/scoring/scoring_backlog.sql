WITH due AS (SELECT DISTINCT platform, post_id, true AS is_due FROM scorable WHERE post_id IS NOT NULL),
sent AS (
    SELECT platform, post_id, count(DISTINCT request_id) AS requests,
        max(requested_utc) AS last_requested_at, bool_or(is_extracted) AS has_answer
    FROM logged_calls WHERE prompt_kind = 'overall' AND post_id IS NOT NULL
    GROUP BY ALL
)
SELECT platform, post_id,
    CASE WHEN is_due IS NULL THEN 'not_due' WHEN has_answer IS NULL THEN 'never_sent'
        WHEN has_answer THEN 'answered' ELSE 'failed' END AS state,
    coalesce(requests, 0) AS requests, last_requested_at
FROM due FULL JOIN sent USING (platform, post_id)
