-- The latest valid reply of each post and listed persona.
-- needs: checked_replies
SELECT post_id, persona, count(*) AS attempts,
    last(sentiment ORDER BY replied_at, reply_id) FILTER (score IS NOT NULL) AS sentiment,
    last(score ORDER BY replied_at, reply_id) FILTER (score IS NOT NULL) AS score,
    last(reasoning ORDER BY replied_at, reply_id) FILTER (score IS NOT NULL) AS reasoning
FROM checked_replies JOIN personas USING (persona)
GROUP BY post_id, persona
