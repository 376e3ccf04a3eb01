-- The last run's posts with the classifier's and the panel's verdicts.
-- needs: run_posts, hit_panels
SELECT coin, post_id, search_term, num_comments, created_at, text, sentiment, confidence, sentiment_score,
    hit_panels.* EXCLUDE (hit_id)
FROM run_posts LEFT JOIN hit_panels USING (hit_id)
WHERE is_last
