SELECT entity, post_day, posts, negatives,
    coalesce(sum(negatives) OVER fortnight, 0) / 14 AS baseline,
    negatives >= 3 AND 14 * negatives >= 3 * coalesce(sum(negatives) OVER fortnight, 0)
        AND count(*) OVER fortnight >= 5 AS alert
FROM (
    SELECT entity, post_day, count(*) AS posts, count(*) FILTER (sentiment = 'negatif') AS negatives
    FROM dated_posts GROUP BY ALL
)
WINDOW fortnight AS (
    PARTITION BY entity ORDER BY post_day RANGE BETWEEN INTERVAL 14 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
)
QUALIFY negatives > 0
