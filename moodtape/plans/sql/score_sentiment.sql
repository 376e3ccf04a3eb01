-- Every post with the lexicon's verdict.
-- needs: coin_posts, hit_scores
SELECT coin, post_id, text, sentiment, confidence, sentiment_score FROM coin_posts JOIN hit_scores USING (hit_id)
