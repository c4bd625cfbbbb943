SELECT entity, scored_posts.sentiment AS overall_sentiment, entity_scores.sentiment AS entity_sentiment,
    count(*) AS posts, count(*) / sum(count(*)) OVER (PARTITION BY entity) AS post_share
FROM scored_posts JOIN entity_scores USING (text, entity)
GROUP BY entity, scored_posts.sentiment, entity_scores.sentiment
