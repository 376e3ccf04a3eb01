-- Every bar with the sentiment of its hour.
-- needs: hourly_bars, hourly_sentiment
SELECT hourly_bars.*, coalesce(average_sentiment, 0) AS average_sentiment, coalesce(mentions, 0) AS mentions,
    coalesce(average_confidence, 0) AS average_confidence
FROM hourly_bars LEFT JOIN hourly_sentiment USING (coin, hour)
