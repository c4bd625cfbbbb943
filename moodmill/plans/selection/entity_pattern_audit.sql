SELECT platform, entity, valid_pattern, count(*) AS texts,
    count(*) FILTER (names_entity) AS pattern_hits,
    count(*) FILTER (literally) AS literal_hits,
    count(*) FILTER (names_entity AND literally) AS both_hits
FROM (
    SELECT DISTINCT platform, entity, text, names_entity, contains(lower(text), lower(entity)) AS literally,
        try(regexp_matches('', entity)) IS NOT NULL AS valid_pattern
    FROM post_rows WHERE entity IS NOT NULL AND text IS NOT NULL
)
GROUP BY ALL
