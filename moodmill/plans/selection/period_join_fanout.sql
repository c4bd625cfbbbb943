SELECT post_id, posts.entity, keyword, post_day, date_from, date_to
FROM scorable AS posts
LEFT JOIN reporting_periods AS periods ON posts.entity = periods.entity AND post_day BETWEEN date_from AND date_to
WHERE platform = 'twitter'
