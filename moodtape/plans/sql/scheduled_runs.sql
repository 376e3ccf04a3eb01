-- The latest saved row of each coin and hour, and how many runs saved it.
-- needs: run_hours
SELECT coin, hour, run_time AS snapshot_ts, close, average_sentiment, mentions, average_confidence,
    count(*) OVER (PARTITION BY coin, hour)::INT AS snapshots
FROM run_hours
QUALIFY row_number() OVER (PARTITION BY coin, hour ORDER BY run_time DESC) = 1
