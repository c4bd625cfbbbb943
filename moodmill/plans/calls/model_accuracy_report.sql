WITH pairs AS (
    SELECT platform, prompt_kind, tidy_sentiment AS model_label,
        lower(trim(if(prompt_kind = 'overall', overall_label, entity_label), ' ')) AS human_label
    FROM post_labels JOIN verdicts USING (platform, post_id)
    WHERE prompt_kind = 'overall' OR (prompt_kind = 'entity' AND post_labels.entity = verdicts.entity)
    QUALIFY row_number() OVER (PARTITION BY label_id, prompt_kind ORDER BY requested_at DESC, call_id DESC) = 1
)
SELECT platform, prompt_kind, human_label, model_label, count(*) AS judgements,
    count(*) / sum(count(*)) OVER (PARTITION BY platform, prompt_kind, human_label) AS label_share
FROM pairs WHERE human_label IN ('positif', 'negatif', 'netral')
GROUP BY platform, prompt_kind, human_label, model_label
