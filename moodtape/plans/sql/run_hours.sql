-- The snapshot that each run saves.
-- needs: run_bars, run_posts
SELECT run_bars.*, coalesce(avg(sentiment_score), 0) AS average_sentiment, count(post_id) AS mentions,
    coalesce(avg(confidence), 0) AS average_confidence
FROM run_bars LEFT JOIN run_posts USING (run_time, coin, hour)
GROUP BY ALL
