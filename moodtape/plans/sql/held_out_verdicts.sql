-- The posts and personas on which the learned judges are tested, with the logged verdict if any.
-- needs: forum_posts, persona_verdicts
WITH posts AS (
    SELECT post_id, created_at < TIMESTAMPTZ '2025-12-06 00:00:00+00' AS is_early FROM forum_posts
), trained AS (
    SELECT DISTINCT persona FROM posts JOIN persona_verdicts USING (post_id) WHERE is_early AND sentiment IS NOT NULL
)
SELECT post_id, persona, sentiment AS verdict
FROM posts CROSS JOIN trained LEFT JOIN persona_verdicts USING (post_id, persona)
WHERE NOT is_early
