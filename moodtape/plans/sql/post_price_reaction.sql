-- The last close before each post and the first an hour or more after it.
-- needs: coin_posts, hourly_bars
WITH nearby AS (
    SELECT post.coin, post_id, created_at, close, epoch_us(close_time) - epoch_us(created_at) AS distance
    FROM coin_posts post LEFT JOIN hourly_bars bar
        ON bar.coin = post.coin AND abs(epoch_us(close_time) - epoch_us(created_at)) <= 86400000000
)
SELECT coin, post_id, created_at,
    arg_max(close, distance) FILTER (distance <= 0) AS price_before,
    arg_min(close, distance) FILTER (distance >= 3600000000) AS price_after,
    price_after / nullif(price_before, 0) - 1 AS reaction
FROM nearby
GROUP BY coin, post_id, created_at
