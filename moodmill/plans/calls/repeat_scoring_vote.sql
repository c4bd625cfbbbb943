SELECT platform, post_id, entity, prompt_kind, count(*) AS verdicts,
    count(DISTINCT tidy_sentiment) AS distinct_labels,
    first(tidy_sentiment ORDER BY votes DESC, requested_at DESC, call_id DESC) AS sentiment,
    max(votes) / count(*) AS agreement
FROM (
    SELECT *, count(*) OVER (PARTITION BY platform, post_id, entity, prompt_kind, tidy_sentiment) AS votes
    FROM verdicts WHERE post_id IS NOT NULL
)
GROUP BY platform, post_id, entity, prompt_kind
HAVING count(*) >= 2
