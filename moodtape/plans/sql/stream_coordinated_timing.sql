-- The ten-minute bins in which hits name at least three posts about a coin.
SELECT coin, to_timestamp(floor(epoch(created_at) / 600) * 600) AS bin_start, count(DISTINCT post_id) AS post_count,
    list(DISTINCT post_id ORDER BY post_id) AS post_ids
FROM search_hits
WHERE created_at IS NOT NULL
GROUP BY ALL
HAVING post_count >= 3
