-- The hours that count in a backtest, with their sentiment as x and their return as y.
-- needs: history_returns
SELECT coin, hour, place, next_hour, average_sentiment AS x, next_return AS y
FROM history_returns
WHERE mentions >= 1 AND x IS NOT NULL AND y IS NOT NULL
