WITH RECURSIVE pairs AS (
    SELECT text_id, word, polarity, count(*) OVER (PARTITION BY word) AS texts
    FROM (
        SELECT DISTINCT text_id, lower(unnest(regexp_extract_all(text, '\p{L}+'))) AS word
        FROM (SELECT text, row_number() OVER (ORDER BY text) AS text_id FROM scraped GROUP BY text)
    ) LEFT JOIN sentiment_lexicon USING (word)
    QUALIFY polarity IS NOT NULL OR texts >= 5
),
word_values AS (
    SELECT DISTINCT word, CAST(coalesce(polarity, 0) AS DOUBLE) AS value, 0 AS iteration FROM pairs
    UNION ALL
    SELECT word, coalesce(polarity, avg(of_text)), iteration + 1
    FROM (SELECT *, avg(value) OVER (PARTITION BY text_id) AS of_text FROM pairs JOIN word_values USING (word))
    WHERE iteration < 5
    GROUP BY word, polarity, iteration
)
SELECT word, texts, value AS polarity
FROM word_values JOIN (SELECT DISTINCT word, texts FROM pairs WHERE polarity IS NULL) USING (word)
WHERE iteration = 5
