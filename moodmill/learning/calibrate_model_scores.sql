WITH latest AS (
    SELECT platform, post_id, sentiment, abs(score) AS strength FROM answers
    WHERE prompt_kind = 'overall' AND sentiment IN ('positif', 'negatif')
        AND score BETWEEN -1 AND 1 AND json_type(document, '$.score') != 'VARCHAR'
    QUALIFY row_number() OVER (PARTITION BY platform, post_id ORDER BY requested_at DESC, call_id DESC) = 1
),
points AS (
    SELECT sentiment, strength, count(*) AS judgements, count(*) FILTER (human_label = sentiment) AS confirmed
    FROM (SELECT *, lower(trim(overall_label, ' ')) AS human_label FROM post_labels)
    JOIN latest USING (platform, post_id)
    WHERE human_label IN ('positif', 'negatif', 'netral')
    GROUP BY ALL
),
-- The isotonic fit at a point is the greatest, over starts up to it, of the least mean over ends from it on.
means AS (
    SELECT sentiment, starts.strength AS start, ends.strength,
        sum(ends.confirmed) OVER so_far / sum(ends.judgements) OVER so_far AS mean
    FROM points AS starts JOIN points AS ends USING (sentiment)
    WHERE starts.strength <= ends.strength
    WINDOW so_far AS (PARTITION BY sentiment, starts.strength ORDER BY ends.strength)
)
SELECT sentiment, strength, judgements, confirmed, max(least_mean) AS probability
FROM points JOIN (
    SELECT *, min(mean) OVER (PARTITION BY sentiment, start ORDER BY strength DESC) AS least_mean FROM means
) USING (sentiment, strength)
GROUP BY ALL
