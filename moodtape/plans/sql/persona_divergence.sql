-- Each post's verdicts by kind, and their spread if the panel is complete.
-- needs: persona_verdicts
SELECT post_id, count(*) FILTER (score = 1)::INT AS positive, count(*) FILTER (score = 0)::INT AS neutral,
    count(*) FILTER (score = -1)::INT AS negative, (panel_size - count(score))::INT AS missing,
    CASE WHEN count(score) = panel_size THEN max(score) - min(score) END AS persona_divergence
FROM persona_verdicts, (SELECT count(*) AS panel_size FROM personas)
GROUP BY post_id, panel_size
