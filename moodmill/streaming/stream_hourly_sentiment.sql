SELECT entity, date_trunc('hour', posted_at) AS hour_start, count(*) AS posts,
    count(*) FILTER (sentiment = 'positif') AS positif,
    count(*) FILTER (sentiment = 'negatif') AS negatif,
    count(*) FILTER (sentiment = 'netral') AS netral
FROM dated_posts WHERE platform = 'twitter'
GROUP BY ALL
