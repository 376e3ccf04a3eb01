-- Each coin's posts by the clock hours of two zones.
-- needs: coin_posts
WITH clocks AS (
    SELECT zone, coin, date_trunc('hour', timezone(zone, created_at)) AS clock,
        date_diff('minute', timezone('UTC', created_at), timezone(zone, created_at)) AS ahead
    FROM coin_posts, (VALUES ('America/New_York'), ('Asia/Kolkata')) zones(zone)
    WHERE created_at IS NOT NULL
)
SELECT zone, coin, timezone('UTC', clock - to_minutes(ahead)) AS hour,
    strftime(clock, '%Y-%m-%d %H:%M:%S') || CASE WHEN ahead < 0 THEN '-' ELSE '+' END
        || printf('%02d:%02d', abs(ahead) // 60, abs(ahead) % 60) AS local_hour,
    count(*) AS mentions
FROM clocks
GROUP BY ALL
