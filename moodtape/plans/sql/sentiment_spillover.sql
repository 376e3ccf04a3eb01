-- The sentiment of the ten most discussed coins against every other coin's return.
-- needs: history_returns
WITH leaders AS (
    SELECT coin FROM latest_history GROUP BY coin ORDER BY coalesce(sum(mentions), 0) DESC, coin LIMIT 10
), samples AS (
    SELECT one.coin AS leader, other.coin AS follower, one.average_sentiment AS x, other.next_return AS y
    FROM history_returns one JOIN history_returns other ON one.hour = other.hour AND one.coin <> other.coin
    WHERE one.coin IN (FROM leaders) AND one.mentions >= 1 AND x IS NOT NULL AND y IS NOT NULL
)
SELECT leader, follower,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation,
    CASE WHEN count(x) >= 2 THEN avg(((x > 0) = (y > 0))::INT) FILTER (x <> 0) END AS hit_rate,
    count(x) AS sample_size
FROM samples
GROUP BY ALL
