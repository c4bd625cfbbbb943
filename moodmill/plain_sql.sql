-- Definitions that the jobs' statements share.
WITH scraped AS (
    SELECT 'facebook' AS platform, * FROM facebook_posts
    UNION ALL SELECT 'twitter', * FROM twitter_posts
    UNION ALL SELECT 'tiktok', * FROM tiktok_posts
    UNION ALL SELECT 'instagram', * FROM instagram_posts
),
post_rows AS (
    SELECT *,
        author.id AS author_id,
        CASE WHEN post_timestamp BETWEEN -62135596800 AND 253402300799
            THEN make_timestamp(post_timestamp * 1000000) END AS posted_at,
        CAST(posted_at AS DATE) AS post_day,
        make_timestamp(epoch_us(scraped_at)) AS scraped_utc,
        coalesce(try(regexp_matches(text, entity, 'i')), false) AS names_entity
    FROM scraped
),
scorable AS (
    SELECT * FROM post_rows WHERE text IS NOT NULL AND (platform != 'tiktok' OR names_entity)
),
records AS (
    SELECT DISTINCT platform, post_id, text, entity, keyword, search_term, author_id FROM scorable
),
usable_periods AS (
    SELECT DISTINCT entity, date_from, date_to FROM reporting_periods WHERE entity IS NOT NULL AND date_from <= date_to
),
dump_lines AS (
    SELECT split_part(object_path, '/', 2) AS platform, object_path, raw_line,
        CASE WHEN try(json_type(raw_line)) = 'OBJECT' THEN raw_line END AS document,
        document IS NOT NULL
            AND coalesce(json_type(document, '$.author'), 'NULL') IN ('NULL', 'OBJECT')
            AND list_bool_and(list_transform(
                json_extract(document,
                    ['$.post_id', '$.text', '$.entity', '$.keyword', '$.search_term', '$.author.id']),
                lambda value: coalesce(regexp_matches(CAST(value AS VARCHAR), '^("|null$|-?[0-9]+$)'), true)))
            AND list_bool_and(list_transform(
                json_extract(document, ['$.post_timestamp', '$.scrape_timestamp']),
                lambda value: coalesce(CAST(value AS VARCHAR), 'null') = coalesce(
                    CAST(try_cast(CAST(value AS VARCHAR) AS BIGINT) AS VARCHAR), 'null'))) AS fits
    FROM bucket_lines
    WHERE bucket_name = 'landing' AND starts_with(object_path, 'posts/') AND trim(raw_line, ' ') != ''
),
passages AS (
    SELECT text, entity,
        string_agg(piece, ' ') FILTER (try(regexp_matches(piece, entity, 'i'))) AS passage
    FROM (SELECT text, entity, unnest(regexp_split_to_array(text, '[.!?\n]')) AS piece
          FROM (SELECT DISTINCT text, entity FROM scorable))
    GROUP BY text, entity
),
text_scores AS (
    SELECT text,
        count(*) FILTER (polarity > 0) AS positive_hits,
        count(*) FILTER (polarity < 0) AS negative_hits,
        coalesce(CAST(sum(polarity) AS DOUBLE) / count(polarity), 0) AS score,
        CASE WHEN score > 0.2 THEN 'positif' WHEN score < -0.2 THEN 'negatif' ELSE 'netral' END AS sentiment
    FROM (
        SELECT text, lower(unnest(list_append(regexp_extract_all(text, '\p{L}+'), NULL))) AS word
        FROM (SELECT text FROM scraped
              UNION SELECT document ->> '$.text' FROM dump_lines
              UNION SELECT coalesce(passage, '') FROM passages)
        WHERE text IS NOT NULL
    ) LEFT JOIN sentiment_lexicon USING (word)
    GROUP BY text
),
entity_scores AS (
    SELECT passages.text, entity, sentiment, score
    FROM passages JOIN text_scores ON text_scores.text = coalesce(passage, '')
),
scored_records AS (
    SELECT records.*, sentiment, score FROM records JOIN text_scores USING (text)
),
scored_posts AS (
    SELECT * FROM (SELECT DISTINCT platform, post_id, entity, text FROM scorable WHERE entity IS NOT NULL)
    JOIN text_scores USING (text)
),
dated_posts AS (
    SELECT * FROM (
        SELECT DISTINCT platform, post_id, entity, text, posted_at, post_day
        FROM scorable WHERE entity IS NOT NULL AND post_day IS NOT NULL
    ) JOIN text_scores USING (text)
),
logged_calls AS (
    SELECT *,
        make_timestamp(epoch_us(requested_at)) AS requested_utc,
        coalesce(status_code = 200, false) AS is_answered,
        coalesce(status_code = 429 OR status_code BETWEEN 500 AND 599, false) AS is_retryable,
        step = 'extract' AND is_answered AS is_extracted
    FROM (SELECT DISTINCT * FROM model_calls)
),
answers AS (
    SELECT *,
        CASE WHEN is_extracted AND try(json_type(reply)) = 'OBJECT' THEN reply END AS document,
        CASE WHEN json_type(document, '$.sentiment') = 'VARCHAR' THEN document ->> '$.sentiment' END AS sentiment,
        CASE WHEN regexp_full_match(document ->> '$.score', '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?')
            THEN try_cast(document ->> '$.score' AS DOUBLE) END AS score,
        lower(trim(sentiment, ' ')) AS tidy_sentiment
    FROM logged_calls
),
verdicts AS (
    SELECT * FROM answers WHERE tidy_sentiment IN ('positif', 'negatif', 'netral')
)
