WITH checked AS (
    SELECT entity, date_from, date_to, count(*) AS copies,
        CASE WHEN entity IS NULL OR date_from IS NULL OR date_to IS NULL THEN 'incomplete'
            WHEN date_from > date_to THEN 'reversed' ELSE 'ok' END AS status
    FROM reporting_periods GROUP BY entity, date_from, date_to
),
activity AS (
    SELECT entity, date_from, date_to,
        count(DISTINCT [platform, post_id]) AS found, count(DISTINCT post_day) AS active_days
    FROM usable_periods JOIN post_rows USING (entity)
    WHERE post_id IS NOT NULL AND text IS NOT NULL AND post_day BETWEEN date_from AND date_to
    GROUP BY ALL
)
SELECT checked.*,
    if(status = 'ok', (
        SELECT count(*) - 1 FROM usable_periods AS other
        WHERE other.entity = checked.entity
            AND other.date_from <= checked.date_to AND other.date_to >= checked.date_from
    ), NULL) AS overlapping,
    if(status = 'ok', coalesce(found, 0), NULL) AS posts,
    if(status = 'ok', date_to - date_from + 1 - coalesce(active_days, 0), NULL) AS empty_days
FROM checked LEFT JOIN activity USING (entity, date_from, date_to)
