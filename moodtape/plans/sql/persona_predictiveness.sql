-- The classifier and the personas' logged verdicts, ranked as predictors.
-- needs: market_personas, standard_panel
WITH sources AS (
    SELECT coin, 'finbert_baseline' AS source FROM market_personas
    UNION
    SELECT coin, persona FROM market_personas, standard_panel WHERE coin IN (SELECT coin FROM hourly_personas)
), scores AS (
    SELECT coin, 'finbert_baseline' AS source, mentions, average_sentiment AS x, forward_return AS y
    FROM market_personas
    UNION ALL
    SELECT coin, replace(name, '_avg_score', ''), mentions, mean, forward_return
    FROM (UNPIVOT market_personas ON COLUMNS('.*_avg_score') INTO NAME name VALUE mean)
), results AS (
    SELECT coin, source, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation,
        CASE WHEN count(x) >= 2 THEN avg(((x > 0) = (y > 0))::INT) FILTER (x <> 0) END AS hit_rate,
        count(x) AS sample_size
    FROM sources LEFT JOIN (FROM scores WHERE mentions >= 1 AND x IS NOT NULL AND y IS NOT NULL) USING (coin, source)
    GROUP BY coin, source
)
SELECT *, row_number() OVER (PARTITION BY coin ORDER BY round(correlation, 9) DESC NULLS LAST, source)::INT AS position
FROM results
