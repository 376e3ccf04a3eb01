-- The bars that have a next return, with that return as y.
-- needs: hourly_bars
SELECT coin, hour, lead(close) OVER (PARTITION BY coin ORDER BY hour) / nullif(close, 0) - 1 AS y
FROM hourly_bars
QUALIFY y IS NOT NULL
