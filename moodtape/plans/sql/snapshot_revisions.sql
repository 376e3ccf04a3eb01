-- The saved rows that differ from the one saved before them.
SELECT coin, hour, snapshot_ts, lag(snapshot_ts) OVER by_run AS previous_ts,
    lag(close) OVER by_run AS old_close, close,
    lag(average_sentiment) OVER by_run AS old_sentiment, average_sentiment,
    lag(mentions) OVER by_run AS old_mentions, mentions
FROM (
    SELECT DISTINCT coin, hour, snapshot_ts, mentions, CASE WHEN isfinite(close) THEN close END AS close,
        CASE WHEN isfinite(average_sentiment) THEN average_sentiment END AS average_sentiment
    FROM snapshot_rows
)
WINDOW by_run AS (PARTITION BY coin, hour ORDER BY snapshot_ts)
QUALIFY previous_ts IS NOT NULL AND (
    old_close IS DISTINCT FROM close OR old_sentiment IS DISTINCT FROM average_sentiment
    OR old_mentions IS DISTINCT FROM mentions
)
