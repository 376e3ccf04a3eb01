-- The backtest per coin and subreddit.
-- needs: bar_returns, coin_posts, hit_scores
WITH samples AS (
    SELECT coin, lower(subreddit) AS forum, hour, y, coalesce(avg(sentiment_score), 0) AS x
    FROM coin_posts JOIN hit_scores USING (hit_id) JOIN bar_returns USING (coin, hour)
    GROUP BY ALL
)
SELECT coin, forum AS subreddit,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation,
    CASE WHEN count(x) >= 2 THEN avg(((x > 0) = (y > 0))::INT) FILTER (x <> 0) END AS hit_rate,
    count(x) AS sample_size
FROM (SELECT DISTINCT coin, lower(subreddit) AS forum FROM coin_posts) LEFT JOIN samples USING (coin, forum)
GROUP BY ALL
