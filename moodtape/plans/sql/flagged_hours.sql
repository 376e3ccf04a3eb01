-- The flagged hours of history.
-- needs: history_flags
SELECT coin, hour, close, average_sentiment, mentions, sentiment_price_divergence, volume_burst
FROM history_flags
WHERE sentiment_price_divergence OR volume_burst
