SELECT records.* EXCLUDE (platform), sentiment, score
FROM records JOIN entity_scores
    ON records.text = entity_scores.text AND records.entity IS NOT DISTINCT FROM entity_scores.entity
WHERE platform = 'facebook'
