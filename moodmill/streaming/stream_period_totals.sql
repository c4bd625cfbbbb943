SELECT entity, date_from, date_to, count(*) AS posts,
    count(*) FILTER (sentiment = 'positif') AS positif,
    count(*) FILTER (sentiment = 'negatif') AS negatif,
    count(*) FILTER (sentiment = 'netral') AS netral
FROM dated_posts JOIN usable_periods USING (entity)
WHERE platform = 'tiktok' AND post_day BETWEEN date_from AND date_to
GROUP BY ALL
