-- The current hit of each post, whatever the coin.
SELECT * FROM search_hits QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC, hit_id) = 1
