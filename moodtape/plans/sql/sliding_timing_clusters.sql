-- Runs of posts in which each is one of three within ten minutes.
-- needs: coin_posts
WITH crowded AS (
    SELECT coin, created_at, epoch_us(created_at) AS t FROM coin_posts WHERE created_at IS NOT NULL
    WINDOW by_time AS (PARTITION BY coin ORDER BY created_at, post_id)
    QUALIFY least(
        t - lag(t, 2) OVER by_time, lead(t) OVER by_time - lag(t) OVER by_time, lead(t, 2) OVER by_time - t
    ) < 600000000
), paused AS (
    SELECT *, t - lag(t) OVER (PARTITION BY coin ORDER BY t) >= 600000000 AS after_pause FROM crowded
)
SELECT coin, min(created_at) AS first_at, max(created_at) AS last_at, count(*) AS post_count
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY coin ORDER BY t) AS pauses FROM paused)
GROUP BY coin, pauses
