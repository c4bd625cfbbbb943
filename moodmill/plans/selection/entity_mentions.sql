WITH tracked AS MATERIALIZED (
    SELECT DISTINCT entity AS name, regexp_full_match(entity, '[\p{L} ]+') AS is_plain
    FROM reporting_periods WHERE entity != '' AND try(regexp_matches('', entity)) IS NOT NULL
)
SELECT platform, post_id, name AS entity, bool_or(posts.entity IS NOT DISTINCT FROM name) AS collected
FROM tracked JOIN (SELECT *, lower(text) AS lowered FROM scraped) AS posts ON post_id IS NOT NULL AND text IS NOT NULL
GROUP BY platform, post_id, name
HAVING bool_or(CASE WHEN is_plain THEN contains(lowered, lower(name)) ELSE regexp_matches(text, name, 'i') END)
