SELECT * FROM scored_records ANTI JOIN (
    SELECT platform, post_id
    FROM (FROM post_rows QUALIFY scraped_at = max(scraped_at) OVER (PARTITION BY platform, post_id))
    GROUP BY ALL HAVING count(text) = 0
) USING (platform, post_id)
