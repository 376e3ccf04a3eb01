-- For every hour, the backtest over the 168 rows before it.
-- needs: history_samples
SELECT own.coin, own.hour,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation,
    CASE WHEN count(x) >= 2 THEN avg(((x > 0) = (y > 0))::INT) FILTER (x <> 0) END AS hit_rate,
    count(x) AS sample_size
FROM history_returns own
LEFT JOIN history_samples past ON past.coin = own.coin AND past.place BETWEEN own.place - 168 AND own.place - 1
GROUP BY ALL
