-- The backtest of each coin over the loaded history.
-- needs: history_samples
SELECT coin, 'finbert_baseline' AS source,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation,
    CASE WHEN count(x) >= 2 THEN avg(((x > 0) = (y > 0))::INT) FILTER (x <> 0) END AS hit_rate,
    count(x) AS sample_size
FROM latest_history LEFT JOIN history_samples USING (coin, hour)
GROUP BY coin
