-- Per coin, the regression of the next return on the last move (m) and sentiment (x).
-- needs: history_samples
WITH samples AS (
    SELECT own.coin, own.hour, previous.next_return AS m, x, y
    FROM history_samples own
    JOIN history_returns previous ON previous.coin = own.coin AND previous.place = own.place - 1
    WHERE m IS NOT NULL
), moments AS (
    SELECT coin, count(x) AS sample_size, var_pop(m) AS mm, var_pop(x) AS xx, var_pop(y) AS yy,
        covar_pop(m, x) AS mx, covar_pop(m, y) AS my, covar_pop(x, y) AS xy,
        count(x) >= 10 AND min(m) < max(m) AND min(x) < max(x) AND min(y) < max(y) AND abs(corr(m, x)) <= 0.9999
            AS solvable
    FROM latest_history LEFT JOIN samples USING (coin, hour)
    GROUP BY coin
)
SELECT coin, sample_size,
    CASE WHEN solvable THEN (xx * my - mx * xy) / (mm * xx - mx * mx) END AS momentum_weight,
    CASE WHEN solvable THEN (mm * xy - mx * my) / (mm * xx - mx * mx) END AS sentiment_weight,
    (momentum_weight * my + sentiment_weight * xy) / yy - my * my / (mm * yy) AS added_r2
FROM moments
