SELECT periods.*, count(sentiment) AS posts,
    count(*) FILTER (sentiment = 'positif') AS positif,
    count(*) FILTER (sentiment = 'negatif') AS negatif,
    count(*) FILTER (sentiment = 'netral') AS netral,
    (positif - negatif) / nullif(posts, 0) AS net_sentiment,
    net_sentiment - lag(net_sentiment) OVER (PARTITION BY periods.entity ORDER BY date_from, date_to) AS net_change
FROM usable_periods AS periods
LEFT JOIN dated_posts ON dated_posts.entity = periods.entity AND post_day BETWEEN date_from AND date_to
GROUP BY periods.entity, date_from, date_to
