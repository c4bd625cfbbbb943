WITH RECURSIVE edges AS (
    -- Each match swallows the word before its @, so one that starts with the @ had none.
    SELECT DISTINCT lower(username) AS source, lower(split_part(found, '@', 2)) AS target
    FROM (
        SELECT author.username, unnest(regexp_extract_all(text, '[A-Za-z0-9_]*(@[A-Za-z0-9_]+)+')) AS found
        FROM twitter_posts
    )
    WHERE starts_with(found, '@') AND source != target
),
accounts AS (
    SELECT handle, count(*) FILTER (sends) AS out_degree, count(*) FILTER (NOT sends) AS mentioned_by,
        count(*) OVER () AS size
    FROM (SELECT source AS handle, true AS sends FROM edges UNION ALL SELECT target, false FROM edges)
    GROUP BY handle
),
ranks AS (
    SELECT *, 1 / size AS influence, 0 AS iteration FROM accounts
    UNION ALL
    SELECT handle, out_degree, mentioned_by, size,
        0.15 / size + 0.85 * (coalesce(received, 0) + sum(if(out_degree = 0, influence, 0)) OVER () / size),
        iteration + 1
    FROM ranks LEFT JOIN (
        SELECT target, sum(influence / out_degree) AS received FROM edges JOIN ranks ON source = handle GROUP BY target
    ) ON target = handle
    WHERE iteration < 20
)
SELECT handle, mentioned_by, influence FROM ranks WHERE iteration = 20
