SELECT platform, post_id, entity, post_day,
    CASE WHEN entity IS NULL THEN 'no_entity'
        WHEN post_day IS NULL THEN 'undated'
        WHEN count(date_from) = 0 THEN 'no_period'
        WHEN post_day < min(date_from) THEN 'before_first'
        WHEN post_day > max(date_to) THEN 'after_last'
        ELSE 'in_gap' END AS reason,
    CAST(min(least(abs(post_day - date_from), abs(post_day - date_to))) AS INTEGER) AS days_off
FROM post_rows LEFT JOIN usable_periods USING (entity)
WHERE text IS NOT NULL
GROUP BY platform, post_id, entity, post_day
HAVING count(*) FILTER (post_day BETWEEN date_from AND date_to) = 0
