-- The posts with a complete panel, and when it became complete.
-- needs: persona_divergence
SELECT post_id, persona_divergence, avg(score) AS mean_score, max(answered_at) AS completed_at
FROM persona_divergence JOIN persona_verdicts USING (post_id) JOIN (
    SELECT post_id, persona, min(replied_at) AS answered_at FROM checked_replies WHERE score IS NOT NULL GROUP BY ALL
) USING (post_id, persona)
WHERE missing = 0
GROUP BY ALL
