-- The hours that are grouped into regimes, with their three coordinates.
-- needs: history_flags
SELECT coin, hour, average_sentiment, mentions_zscore, least(greatest(price_trend, -0.1), 0.1) AS price_trend
FROM history_flags
WHERE average_sentiment IS NOT NULL AND mentions_zscore IS NOT NULL AND price_trend IS NOT NULL
