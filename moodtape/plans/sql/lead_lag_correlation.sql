-- The correlation of sentiment with the return some rows earlier or later.
-- needs: history_returns
WITH grid AS (
    FROM (SELECT DISTINCT coin FROM latest_history), (SELECT range::INT AS shift FROM range(-12, 13))
), samples AS (
    SELECT grid.*, own.average_sentiment AS x, other.next_return AS y
    FROM grid
    JOIN history_returns own ON own.coin = grid.coin
    JOIN history_returns other ON other.coin = own.coin AND other.place = own.place + shift
    WHERE own.mentions >= 1 AND x IS NOT NULL AND y IS NOT NULL
)
SELECT coin, shift, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation,
    count(x) AS sample_size
FROM grid LEFT JOIN samples USING (coin, shift)
GROUP BY ALL
