-- The backfill by New York calendar day.
-- needs: sentiment_backfill
SELECT coin, timezone('America/New_York', hour)::DATE AS day, count(*) AS hours, first(open ORDER BY hour) AS open,
    max(high) AS high, min(low) AS low, last(close ORDER BY hour) AS close, sum(volume) AS volume,
    sum(mentions)::BIGINT AS mentions,
    coalesce(round(sum(average_sentiment * mentions) / nullif(sum(mentions), 0), 9), 0) AS average_sentiment
FROM sentiment_backfill
GROUP BY 1, 2
