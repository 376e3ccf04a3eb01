-- Every bar with its next return and all sources' hourly means.
-- needs: sentiment_backfill, hourly_personas
SELECT coin, hour, close, average_sentiment, sentiment_backfill.mentions,
    lead(close) OVER (PARTITION BY coin ORDER BY hour) / nullif(close, 0) - 1 AS forward_return,
    hourly_personas.* EXCLUDE (coin, hour, mentions)
FROM sentiment_backfill LEFT JOIN hourly_personas USING (coin, hour)
