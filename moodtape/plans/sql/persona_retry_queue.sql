-- The calls that are still needed to complete the panel.
-- needs: checked_replies, forum_posts
SELECT post_id, persona, count(reply_id) AS attempts, max(replied_at) AS last_tried_at, prompt,
    left(coalesce(title, '') || ' ' || coalesce(body, ''), 2000) AS text
FROM forum_posts CROSS JOIN personas LEFT JOIN checked_replies USING (post_id, persona)
WHERE post_id IN (SELECT post_id FROM persona_replies JOIN personas USING (persona))
GROUP BY ALL
HAVING count(score) = 0
