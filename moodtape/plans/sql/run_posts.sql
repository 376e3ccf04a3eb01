-- Each run's classified posts.
-- needs: run_hits, hit_scores
SELECT *, to_timestamp(floor(epoch(created_at) / 3600) * 3600) AS hour
FROM run_hits JOIN hit_scores USING (hit_id)
WHERE coin IN (SELECT coin FROM coins)
QUALIFY row_number() OVER (PARTITION BY run_time, coin, post_id ORDER BY fetched_at DESC, hit_id) = 1
