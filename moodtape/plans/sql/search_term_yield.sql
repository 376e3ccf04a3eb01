-- What each planned or seen search contributes.
-- needs: search_plan, coin_posts
WITH found AS (
    SELECT *, count(*) OVER (PARTITION BY coin, post_id) AS finders
    FROM (SELECT DISTINCT coin, subreddit, search_term, post_id FROM search_hits)
)
SELECT coin, subreddit, search_term, coalesce(planned, false) AS planned, coalesce(posts, 0) AS posts,
    coalesce(sole_posts, 0) AS sole_posts, coalesce(credited_posts, 0) AS credited_posts
FROM (SELECT DISTINCT coin, subreddit, search_term, true AS planned FROM search_plan)
FULL JOIN (
    SELECT coin, subreddit, search_term, count(*) AS posts, count(*) FILTER (finders = 1) AS sole_posts
    FROM found GROUP BY ALL
) USING (coin, subreddit, search_term)
LEFT JOIN (
    SELECT coin, subreddit, search_term, count(*) AS credited_posts FROM coin_posts GROUP BY ALL
) USING (coin, subreddit, search_term)
