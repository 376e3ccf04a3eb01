-- The posts on which the learned classifier is tested, with their newest usable hand label if any.
-- needs: forum_posts
SELECT post_id,
    arg_max(lower(label), label_id) FILTER (lower(label) IN ('positive', 'negative', 'neutral')) AS label
FROM forum_posts LEFT JOIN post_labels USING (post_id)
WHERE created_at >= TIMESTAMPTZ '2025-12-03 00:00:00+00'
GROUP BY post_id
