-- The hits that the last run keeps.
-- needs: run_hits
SELECT coin, subreddit, search_term, post_id, position, hit_id, fetched_at, created_at FROM run_hits WHERE is_last
