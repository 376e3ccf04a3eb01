-- The returns after each kind of flag and after all hours.
-- needs: history_flags, forward_returns
WITH grid AS (
    FROM (VALUES ('all_hours'), ('burst'), ('bullish_divergence'), ('bearish_divergence')) signals(signal),
        (VALUES (1), (6), (24)) horizons(horizon)
), moves AS (
    SELECT grid.*, CASE horizon WHEN 1 THEN return_1 WHEN 6 THEN return_6 ELSE return_24 END AS y
    FROM grid, history_flags JOIN forward_returns USING (coin, hour)
    WHERE CASE signal
        WHEN 'burst' THEN volume_burst
        WHEN 'bullish_divergence' THEN sentiment_price_divergence AND average_sentiment > 0
        WHEN 'bearish_divergence' THEN sentiment_price_divergence AND average_sentiment < 0
        ELSE true
    END
)
SELECT signal, horizon, count(y) AS events, avg(y) AS mean_return, avg(abs(y)) AS mean_abs_return,
    avg((y > 0)::INT) AS up_share
FROM grid LEFT JOIN moves USING (signal, horizon)
GROUP BY ALL
