-- Per hour, Spearman's correlation of sentiment and return across coins.
-- needs: history_samples
WITH ranks AS (
    SELECT hour,
        rank() OVER (PARTITION BY hour ORDER BY own.x) + (count(*) OVER (PARTITION BY hour, own.x) - 1) / 2 AS x,
        rank() OVER (PARTITION BY hour ORDER BY own.y) + (count(*) OVER (PARTITION BY hour, own.y) - 1) / 2 AS y
    FROM history_samples own
    WHERE next_hour = hour + INTERVAL 1 HOUR
)
SELECT hour, count(x) AS coins,
    CASE WHEN count(x) >= 3 AND min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS rank_correlation
FROM (SELECT DISTINCT hour FROM latest_history) LEFT JOIN ranks USING (hour)
GROUP BY hour
