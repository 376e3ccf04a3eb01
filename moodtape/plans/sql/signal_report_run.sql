-- The last run's divergence hours, burst hours and clusters of posts.
-- needs: run_flags
SELECT coin, 'divergence' AS kind, hour AS starts_at, close, average_sentiment, mentions,
    NULL::BIGINT AS post_count, NULL::VARCHAR[] AS post_ids
FROM run_flags WHERE sentiment_price_divergence
UNION ALL
SELECT coin, 'burst', hour, close, average_sentiment, mentions, NULL, NULL FROM run_flags WHERE volume_burst
UNION ALL
SELECT coin, 'cluster', to_timestamp(floor(epoch(created_at) / 600) * 600), NULL, NULL, NULL,
    count(*), list(post_id ORDER BY post_id)
FROM run_posts WHERE is_last GROUP BY 1, 3 HAVING count(*) >= 3
