-- The three most commented posts of each burst hour.
-- needs: backfill_flags
SELECT coin, hour,
    row_number() OVER (PARTITION BY coin, hour ORDER BY num_comments DESC NULLS LAST, post_id)::INT AS position,
    mentions, post_id, title, num_comments, sentiment_score
FROM backfill_flags JOIN coin_posts USING (coin, hour) JOIN hit_scores USING (hit_id)
WHERE volume_burst
QUALIFY position <= 3
