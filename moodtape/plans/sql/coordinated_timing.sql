-- The ten-minute bins with at least three posts about a coin.
-- needs: coin_posts
SELECT coin, to_timestamp(floor(epoch(created_at) / 600) * 600) AS bin_start, count(*) AS post_count,
    list(post_id ORDER BY post_id) AS post_ids
FROM coin_posts
WHERE created_at IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 3
