-- The backtest on sentiment as first saved and as later revised.
-- needs: baseline_predictiveness
WITH first_saved AS (
    SELECT coin, hour, average_sentiment AS x, mentions AS first_mentions
    FROM snapshot_rows WHERE snapshot_ts >= hour + INTERVAL 1 HOUR
    QUALIFY row_number() OVER (PARTITION BY coin, hour ORDER BY snapshot_ts) = 1
), samples AS (
    SELECT coin, hour, x, next_return AS y FROM first_saved JOIN history_returns USING (coin, hour)
    WHERE first_mentions >= 1 AND isfinite(x) AND y IS NOT NULL
)
SELECT coin, 'first' AS basis,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation,
    CASE WHEN count(x) >= 2 THEN avg(((x > 0) = (y > 0))::INT) FILTER (x <> 0) END AS hit_rate,
    count(x) AS sample_size
FROM latest_history LEFT JOIN samples USING (coin, hour)
GROUP BY coin
UNION ALL
SELECT coin, 'latest', correlation, hit_rate, sample_size FROM baseline_predictiveness
