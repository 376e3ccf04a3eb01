-- The logged verdicts together with the word counter's answers to the outstanding requests.
-- needs: persona_verdicts, persona_retry_queue, forum_posts, hit_judgements
SELECT post_id, persona, attempts + 1 AS attempts, sentiment, score, reasoning,
    CASE WHEN score IS NULL THEN 'failed' ELSE 'judged' END AS outcome
FROM persona_retry_queue JOIN forum_posts USING (post_id) LEFT JOIN hit_judgements USING (hit_id, persona)
UNION ALL
SELECT *, CASE WHEN score IS NULL THEN 'unsent' ELSE 'kept' END
FROM persona_verdicts ANTI JOIN persona_retry_queue USING (post_id, persona)
