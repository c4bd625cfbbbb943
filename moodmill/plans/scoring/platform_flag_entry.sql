SELECT flag, sentiment, platform || '_posts' AS source_table, flag || '/alt/inference' AS folder, count(*) AS records
FROM scored_records
JOIN (VALUES ('twitter', 'twitter'), ('tiktok', 'tiktok'), ('Facebook', 'twitter')) AS runs (flag, platform)
    USING (platform)
GROUP BY ALL
