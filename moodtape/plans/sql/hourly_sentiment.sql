-- The sentiment of each coin's posts by hour.
-- needs: coin_posts, hit_scores
SELECT coin, hour, avg(sentiment_score) AS average_sentiment, count(*) AS mentions,
    avg(confidence) AS average_confidence
FROM coin_posts JOIN hit_scores USING (hit_id)
WHERE hour IS NOT NULL
GROUP BY coin, hour
