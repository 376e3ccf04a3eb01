-- The running product of each hour's gain and fee when trading with the sentiment, beside holding the coin.
-- needs: latest_history
WITH exposed AS (
    SELECT coin, hour, close, coalesce(CASE WHEN mentions >= 1 THEN sign(average_sentiment) END, 0)::INT AS exposure
    FROM latest_history
    WHERE close > 0
),
steps AS (
    SELECT *, lag(exposure, 1, 0) OVER series AS held, coalesce(close / lag(close) OVER series - 1, 0) AS move,
        close / first_value(close) OVER series AS hold_equity
    FROM exposed
    WINDOW series AS (PARTITION BY coin ORDER BY hour)
),
grown AS (
    SELECT *, product(greatest(0, 1 + held * move) * (1 - 0.001::DOUBLE * abs(exposure - held)))
        OVER (PARTITION BY coin ORDER BY hour) AS equity
    FROM steps
)
SELECT coin, hour, exposure, equity, greatest(1, max(equity) OVER (PARTITION BY coin ORDER BY hour)) AS peak_equity,
    hold_equity
FROM grown
