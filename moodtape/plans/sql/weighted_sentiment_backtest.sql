-- The backtest of each coin under three weightings of its posts.
-- needs: bar_returns, coin_posts, hit_scores
WITH grid AS (
    FROM (SELECT DISTINCT coin FROM hourly_bars), (VALUES ('equal'), ('confidence'), ('comments')) kinds(weighting)
), weighted AS (
    SELECT coin, hour, weighting, sentiment_score, CASE weighting
        WHEN 'equal' THEN 1 WHEN 'confidence' THEN confidence ELSE 1 + greatest(coalesce(num_comments, 0), 0)
    END AS weight
    FROM grid JOIN coin_posts USING (coin) JOIN hit_scores USING (hit_id)
    WHERE sentiment_score IS NOT NULL
), samples AS (
    SELECT coin, hour, weighting, y, round(sum(weight * sentiment_score) / sum(weight), 9) AS x
    FROM weighted JOIN bar_returns USING (coin, hour)
    GROUP BY ALL
)
SELECT coin, weighting,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation,
    CASE WHEN count(x) >= 2 THEN avg(((x > 0) = (y > 0))::INT) FILTER (x <> 0) END AS hit_rate,
    count(x) AS sample_size
FROM grid LEFT JOIN samples USING (coin, weighting)
GROUP BY ALL
