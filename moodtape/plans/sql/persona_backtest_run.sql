-- The last run's classifier and personas, ranked as predictors.
-- needs: sentiment_run, hit_judgements, standard_panel
WITH hours AS (
    SELECT *, lead(close) OVER (PARTITION BY coin ORDER BY hour) / nullif(close, 0) - 1 AS y FROM sentiment_run
), sources AS (
    SELECT coin, 'finbert_baseline' AS source FROM hours
    UNION
    SELECT coin, persona FROM hours, standard_panel WHERE coin IN (SELECT coin FROM run_posts WHERE is_last)
), scores AS (
    SELECT coin, 'finbert_baseline' AS source, mentions, average_sentiment AS x, y FROM hours
    UNION ALL
    SELECT coin, persona, mentions, avg(score), y
    FROM hours JOIN run_posts USING (coin, hour) JOIN hit_judgements USING (hit_id)
    WHERE is_last
    GROUP BY coin, hour, persona, mentions, y
), results AS (
    SELECT coin, source, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation,
        CASE WHEN count(x) >= 2 THEN avg(((x > 0) = (y > 0))::INT) FILTER (x <> 0) END AS hit_rate,
        count(x) AS sample_size
    FROM sources LEFT JOIN (FROM scores WHERE mentions >= 1 AND x IS NOT NULL AND y IS NOT NULL) USING (coin, source)
    GROUP BY coin, source
)
SELECT *, row_number() OVER (PARTITION BY coin ORDER BY round(correlation, 9) DESC NULLS LAST, source)::INT AS position
FROM results
