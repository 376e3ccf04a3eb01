-- The current hit of each coin and post, with the number of hits it stands for.
-- needs: coin_posts
SELECT coin, post_id, subreddit, search_term, title, body, num_comments, created_at, reddit_url, external_url,
    fetched_at, hits
FROM coin_posts
JOIN (SELECT coin, post_id, count(DISTINCT hit_id) AS hits FROM search_hits GROUP BY ALL) USING (coin, post_id)
