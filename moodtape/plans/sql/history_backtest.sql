-- The backtest over each coin's history in the stored files.
-- needs: stored_history
WITH samples AS (
    SELECT coin, hour, average_sentiment AS x,
        lead(close) OVER (PARTITION BY coin ORDER BY hour) / nullif(close, 0) - 1 AS y
    FROM stored_history
    QUALIFY mentions >= 1 AND x IS NOT NULL AND y IS NOT NULL
)
SELECT coin, count(*) AS hours, count(*) FILTER (mentions > 0) AS active_hours, 'finbert_baseline' AS source,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation,
    CASE WHEN count(x) >= 2 THEN avg(((x > 0) = (y > 0))::INT) FILTER (x <> 0) END AS hit_rate,
    count(x) AS sample_size
FROM stored_history LEFT JOIN samples USING (coin, hour)
GROUP BY coin
