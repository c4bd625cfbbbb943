WITH RECURSIVE copies AS (
    SELECT author_id, min(author_id) OVER (PARTITION BY text) AS first_author
    FROM (SELECT DISTINCT text, author.id AS author_id FROM twitter_posts WHERE length(text) >= 30)
    WHERE author_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY text) > 1
),
links AS (SELECT author_id AS one, first_author AS other FROM copies UNION SELECT first_author, author_id FROM copies),
members (author_id, group_id) USING KEY (author_id) AS (
    SELECT DISTINCT author_id, author_id FROM copies
    UNION ALL
    SELECT other, min(changed.group_id)
    FROM members AS changed
    JOIN links ON one = changed.author_id
    JOIN recurring.members AS known ON known.author_id = other AND changed.group_id < known.group_id
    GROUP BY other
)
SELECT author_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size, count(*) AS shared_texts
FROM members JOIN copies USING (author_id)
GROUP BY author_id, group_id
