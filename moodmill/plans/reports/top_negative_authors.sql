WITH accounts AS (
    SELECT entity, platform, author_id, count(*) AS posts, count(*) FILTER (sentiment = 'negatif') AS negatives,
        sum(negatives) OVER (PARTITION BY entity) AS all_negatives
    FROM (SELECT DISTINCT platform, post_id, entity, text, author_id FROM scorable WHERE entity IS NOT NULL)
    JOIN text_scores USING (text)
    GROUP BY entity, platform, author_id
)
SELECT entity,
    CAST(row_number() OVER (PARTITION BY entity ORDER BY negatives DESC, platform, author_id) AS INTEGER) AS place,
    platform, author_id, posts, negatives, negatives / all_negatives AS negative_share
FROM accounts WHERE author_id IS NOT NULL AND negatives > 0
QUALIFY place <= 10
