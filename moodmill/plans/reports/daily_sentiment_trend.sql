SELECT entity, post_day, posts, balance / posts AS net_sentiment,
    CAST(sum(posts) OVER week AS BIGINT) AS posts_7d,
    sum(balance) OVER week / posts_7d AS net_sentiment_7d
FROM (
    SELECT entity, post_day, count(*) AS posts,
        count(*) FILTER (sentiment = 'positif') - count(*) FILTER (sentiment = 'negatif') AS balance
    FROM dated_posts GROUP BY ALL
)
WINDOW week AS (PARTITION BY entity ORDER BY post_day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
