WITH totals AS (
    SELECT entity, count(*) FILTER (sentiment = 'negatif') AS all_negative,
        count(*) FILTER (sentiment != 'negatif') AS all_other
    FROM scored_posts GROUP BY entity
),
counts AS (
    SELECT entity, word, count(*) FILTER (sentiment = 'negatif') AS negative_posts,
        count(*) FILTER (sentiment != 'negatif') AS other_posts
    FROM (SELECT DISTINCT *, lower(unnest(regexp_extract_all(text, '\p{L}+'))) AS word FROM scored_posts)
    ANTI JOIN sentiment_lexicon USING (word)
    GROUP BY entity, word
),
lifts AS (
    SELECT *, ((negative_posts + 1) / (other_posts + 1)) * ((all_other + 2) / (all_negative + 2)) AS lift
    FROM counts JOIN totals USING (entity) WHERE negative_posts >= 3
)
SELECT entity, CAST(row_number() OVER (PARTITION BY entity ORDER BY lift DESC, word) AS INTEGER) AS place,
    word, negative_posts, other_posts, lift
FROM lifts QUALIFY place <= 20
