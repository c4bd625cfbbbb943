WITH leanings AS (
    SELECT platform, post_id,
        sum(CASE lower(trim(overall_label, ' ')) WHEN 'positif' THEN 1 WHEN 'negatif' THEN -1 END) AS leaning
    FROM post_labels GROUP BY ALL
),
latest AS (
    SELECT platform, post_id, text FROM post_rows WHERE text IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY platform, post_id ORDER BY scraped_at DESC, text DESC) = 1
)
SELECT word, polarity,
    count(*) FILTER (leaning * polarity > 0) AS agreeing,
    count(*) FILTER (leaning * polarity < 0) AS contradicting,
    contradicting > 0 AND contradicting - agreeing >= 2 * sqrt(contradicting + agreeing) AS suspect
FROM sentiment_lexicon LEFT JOIN (
    SELECT DISTINCT platform, post_id, leaning, lower(unnest(regexp_extract_all(text, '\p{L}+'))) AS word
    FROM latest JOIN leanings USING (platform, post_id)
) USING (word)
GROUP BY word, polarity
