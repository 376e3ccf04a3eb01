-- Every post with the panel's judgements.
-- needs: coin_posts, hit_panels
SELECT coin, post_id, hit_panels.* EXCLUDE (hit_id) FROM coin_posts LEFT JOIN hit_panels USING (hit_id)
