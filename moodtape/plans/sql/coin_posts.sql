-- The current hit of each coin and post, with the hour in which the post was created.
SELECT *, to_timestamp(floor(epoch(created_at) / 3600) * 3600) AS hour FROM search_hits
QUALIFY row_number() OVER (PARTITION BY coin, post_id ORDER BY fetched_at DESC, hit_id) = 1
