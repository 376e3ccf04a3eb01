-- Every hour of history with the returns over 1, 6 and 24 rows.
-- needs: latest_history
SELECT coin, hour, close,
    lead(close, 1) OVER by_hour / nullif(close, 0) - 1 AS return_1,
    lead(close, 6) OVER by_hour / nullif(close, 0) - 1 AS return_6,
    lead(close, 24) OVER by_hour / nullif(close, 0) - 1 AS return_24
FROM latest_history
WINDOW by_hour AS (PARTITION BY coin ORDER BY hour)
