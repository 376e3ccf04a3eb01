-- The backtest of each coin for every horizon and minimum number of mentions.
-- needs: history_returns
WITH grid AS (
    FROM (SELECT DISTINCT coin FROM latest_history),
        (VALUES (1), (2), (3), (6), (12), (24)) horizons(horizon),
        (VALUES (0), (1), (3), (10)) minimums(min_mentions)
), samples AS (
    SELECT grid.*, own.average_sentiment AS x, later.close / nullif(own.close, 0) - 1 AS y
    FROM grid
    JOIN history_returns own ON own.coin = grid.coin
    JOIN history_returns later ON later.coin = own.coin AND later.place = own.place + horizon
    WHERE coalesce(own.mentions, 0) >= min_mentions AND x IS NOT NULL AND y IS NOT NULL
)
SELECT coin, horizon, min_mentions,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation,
    CASE WHEN count(x) >= 2 THEN avg(((x > 0) = (y > 0))::INT) FILTER (x <> 0) END AS hit_rate,
    count(x) AS sample_size
FROM grid LEFT JOIN samples USING (coin, horizon, min_mentions)
GROUP BY ALL
