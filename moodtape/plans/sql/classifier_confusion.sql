-- Hand labels counted by actual and predicted sentiment.
-- needs: forum_posts, hit_scores
SELECT actual, predicted, count(*) AS labels, count(*) / sum(count(*)) OVER (PARTITION BY actual) AS share,
    avg(confidence) AS average_confidence
FROM (
    SELECT coalesce(sentiment, 'failed') AS predicted, confidence,
        CASE WHEN lower(label) IN ('positive', 'negative', 'neutral') THEN lower(label) ELSE 'unknown' END AS actual
    FROM post_labels JOIN forum_posts USING (post_id) JOIN hit_scores USING (hit_id)
)
GROUP BY actual, predicted
