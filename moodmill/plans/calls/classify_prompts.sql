-- The wording of the two classify prompts.
SELECT text, entity,
    narrow ||
    'Klasifikasikan sentiment text berikut menjadi positif, negatif, atau netral dan berikan probabilitas score nya.'
    || narrow || 'Jika netral maka berikan probabilitas score -0.2 hingga 0.2'
    || narrow || text || narrow AS overall_prompt,
    wide || 'Klasifikasikan sentiment text berikut terhadap entitas "' || coalesce(entity, 'None')
    || '" menjadi positif, negatif, atau netral dan berikan probabilitas score nya.'
    || wide || 'Jika netral maka berikan probabilitas score -0.2 hingga 0.2'
    || wide || text || wide AS entity_prompt
FROM (
    SELECT DISTINCT text, entity, chr(10) || repeat(' ', 6) AS narrow, chr(10) || repeat(' ', 8) AS wide
    FROM twitter_posts WHERE text IS NOT NULL
)
