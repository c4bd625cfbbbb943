SELECT platform, if(fits, 'ok', 'malformed') AS status,
    good ->> '$.post_id' AS post_id, good ->> '$.text' AS text, good ->> '$.entity' AS entity,
    good ->> '$.keyword' AS keyword, good ->> '$.search_term' AS search_term, good ->> '$.author.id' AS author_id,
    CAST(good ->> '$.post_timestamp' AS BIGINT) AS post_timestamp,
    CAST(good ->> '$.scrape_timestamp' AS BIGINT) AS scrape_timestamp,
    if(fits, NULL, raw_line) AS bad_line
FROM (SELECT *, if(fits, document, NULL) AS good FROM dump_lines)
