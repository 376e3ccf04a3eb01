-- How often every two personas agree.
-- needs: persona_verdicts
WITH both_voted AS (
    SELECT one.persona AS persona_a, other.persona AS persona_b, one.score AS a, other.score AS b
    FROM persona_verdicts one JOIN persona_verdicts other USING (post_id)
    WHERE a IS NOT NULL AND b IS NOT NULL
), shares AS (
    SELECT persona_a, persona_b, count(a) AS posts, avg((a = b)::INT) AS agreement, avg((a * b = -1)::INT) AS opposed,
        avg((a = 1)::INT) * avg((b = 1)::INT) + avg((a = 0)::INT) * avg((b = 0)::INT)
            + avg((a = -1)::INT) * avg((b = -1)::INT) AS by_chance
    FROM (SELECT persona AS persona_a FROM personas)
    JOIN (SELECT persona AS persona_b FROM personas) ON persona_a < persona_b
    LEFT JOIN both_voted USING (persona_a, persona_b)
    GROUP BY ALL
)
SELECT * EXCLUDE (by_chance), (agreement - by_chance) / nullif(1 - by_chance, 0) AS kappa FROM shares
