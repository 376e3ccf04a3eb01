-- Neighbouring rows of a coin that lie more than an hour apart.
-- needs: latest_history
SELECT coin, hour AS last_before, lead(hour) OVER by_hour AS first_after,
    ceil((epoch(first_after) - epoch(hour)) / 3600)::BIGINT - 1 AS missing_hours,
    lead(close) OVER by_hour / nullif(close, 0) - 1 AS return_across
FROM latest_history
WINDOW by_hour AS (PARTITION BY coin ORDER BY hour)
QUALIFY missing_hours > 0
