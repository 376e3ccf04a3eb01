-- The flagged hours in the stored files.
-- needs: stored_history_flags
SELECT coin, hour, close, average_sentiment, mentions, sentiment_price_divergence, volume_burst
FROM stored_history_flags
WHERE sentiment_price_divergence OR volume_burst
