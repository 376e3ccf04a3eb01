-- The posts of the crowded bins, one row each.
-- needs: coordinated_timing
SELECT coin, bin_start, post_id, created_at, post_count
FROM (SELECT coin, bin_start, post_count, unnest(post_ids) AS post_id FROM coordinated_timing)
JOIN coin_posts USING (coin, post_id)
