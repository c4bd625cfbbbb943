SELECT text, positive_hits, negative_hits, sentiment, score, count(*) AS records, 2 * (count(*) - 1) AS calls_saved
FROM records JOIN text_scores USING (text)
GROUP BY ALL
