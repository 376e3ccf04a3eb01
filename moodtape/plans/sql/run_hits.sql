-- The hundred newest posts of each search, as each run sees them.
-- needs: run_times
SELECT *, row_number() OVER (
    PARTITION BY run_time, coin, subreddit, search_term ORDER BY created_at DESC, post_id
)::INT AS position
FROM (
    SELECT * FROM run_times JOIN search_hits ON fetched_at <= run_time
    QUALIFY row_number() OVER (
        PARTITION BY run_time, coin, subreddit, search_term, post_id ORDER BY fetched_at DESC, hit_id
    ) = 1
)
WHERE created_at > run_time - INTERVAL 720 HOUR AND created_at <= run_time
QUALIFY position <= 100
