SELECT usable.*, sentiment, score
FROM (
    SELECT platform, document ->> '$.post_id' AS post_id, document ->> '$.text' AS text,
        try_cast(document ->> '$.scrape_timestamp' AS BIGINT) AS scrape_timestamp
    FROM dump_lines
    WHERE json_type(document, '$.post_id') = 'VARCHAR' AND json_type(document, '$.text') = 'VARCHAR'
        AND json_type(document, '$.scrape_timestamp') IN ('BIGINT', 'UBIGINT') AND scrape_timestamp IS NOT NULL
) AS usable JOIN text_scores USING (text)
QUALIFY row_number() OVER (PARTITION BY platform, post_id ORDER BY scrape_timestamp DESC, text DESC) = 1
