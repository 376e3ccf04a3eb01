-- Every hour of history with its trend and divergence flag.
-- needs: history_flags
SELECT coin, hour, average_sentiment, price_trend, sentiment_price_divergence FROM history_flags
