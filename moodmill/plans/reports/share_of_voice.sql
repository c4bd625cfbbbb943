SELECT platform, week_start, entity, posts,
    posts / sum(posts) OVER market AS voice_share,
    negatives / nullif(sum(negatives) OVER market, 0) AS negative_share,
    CAST(rank() OVER (market ORDER BY posts DESC) AS INTEGER) AS voice_rank
FROM (
    SELECT platform, CAST(date_trunc('week', post_day) AS DATE) AS week_start, entity,
        count(*) AS posts, count(*) FILTER (sentiment = 'negatif') AS negatives
    FROM dated_posts GROUP BY ALL
)
WINDOW market AS (PARTITION BY platform, week_start)
