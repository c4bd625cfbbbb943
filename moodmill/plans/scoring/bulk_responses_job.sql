WITH firsts AS (
    SELECT attempt, status_code, reply,
        starts_with(prompt, chr(10) || '      Klasifikasikan') AS classifies,
        regexp_extract(prompt,
            if(classifies, '(?s)^\n[^\n]*\n[^\n]*\n {6}(.*)\n {6}$', '(?s)^\n[^\n]*\n {8}(.*)\n {8}$'), 1) AS text
    FROM service_responses
    QUALIFY row_number() OVER (PARTITION BY prompt, attempt ORDER BY response_id) = 1
),
tries AS (
    SELECT asked.text, asked.attempt, second.reply,
        coalesce(first.status_code = 200 AND first.reply IS NOT NULL, false) AS extracts,
        if(extracts, second.status_code, first.status_code) AS status
    FROM (SELECT DISTINCT text, unnest(range(1, 7)) AS attempt FROM records) AS asked
    LEFT JOIN (FROM firsts WHERE classifies) AS first ON first.text = asked.text AND first.attempt = asked.attempt
    LEFT JOIN (FROM firsts WHERE NOT classifies) AS second
        ON second.text = first.reply AND second.attempt = asked.attempt
),
finals AS (
    SELECT text, CASE WHEN extracts AND status = 200 AND try(json_type(reply)) = 'OBJECT' THEN reply END AS document
    FROM tries
    WHERE NOT coalesce(status = 429 OR status BETWEEN 500 AND 599, false)
    QUALIFY row_number() OVER (PARTITION BY text ORDER BY attempt) = 1
)
SELECT records.*,
    CASE WHEN json_type(document, '$.sentiment') = 'VARCHAR' THEN document ->> '$.sentiment'
        ELSE 'inference_error' END AS sentiment,
    CASE WHEN regexp_full_match(document ->> '$.score', '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?')
        THEN try_cast(document ->> '$.score' AS DOUBLE) END AS score
FROM records LEFT JOIN finals USING (text)
