-- The requests that cover each coin's missing and unfinished candles, each starting at the first hour left over.
-- needs: coin_posts, stream_candle_upsert
WITH RECURSIVE due AS MATERIALIZED (
    SELECT coin, hour, (epoch(hour) / 3600)::BIGINT AS number, posts, close_time IS NULL AS missing
    FROM (
        SELECT coin, hour + to_hours(later) AS hour, count(*) FILTER (later = 0) AS posts
        FROM coin_posts, (VALUES (0), (1)) AS steps(later)
        WHERE created_at IS NOT NULL
        GROUP BY 1, 2
    ) LEFT JOIN stream_candle_upsert USING (coin, hour)
    WHERE close_time IS NULL OR fetched_at <= close_time
),
starts AS (
    SELECT coin, min(number) AS start FROM due GROUP BY coin
    UNION ALL
    SELECT coin, min(number) FROM starts JOIN due USING (coin) WHERE number >= start + 500 GROUP BY coin
)
SELECT coin, binance_pair AS pair, min(hour) AS first_hour, max(hour) AS last_hour,
    (max(number) - start + 1)::INT AS candles, count(*) FILTER (missing) AS missing_hours,
    count(*) FILTER (NOT missing) AS unfinished_hours,
    coalesce(sum(posts) FILTER (missing), 0)::BIGINT AS unpriced_posts
FROM starts JOIN due USING (coin) JOIN coins USING (coin)
WHERE number BETWEEN start AND start + 499
GROUP BY coin, binance_pair, start
