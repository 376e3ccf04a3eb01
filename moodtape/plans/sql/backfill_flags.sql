-- Both flags on every hour of the backfill.
-- needs: sentiment_backfill
SELECT * EXCLUDE (filled, excess, scatter),
    coalesce(
        abs(average_sentiment) >= 0.15::DOUBLE AND abs(price_trend) >= 0.005::DOUBLE
            AND sign(average_sentiment) <> sign(price_trend),
        false
    ) AS sentiment_price_divergence,
    CASE WHEN filled AND scatter > 0 THEN excess / sqrt(24 * scatter / 23) END AS mentions_zscore,
    filled AND scatter > 0 AND excess > 0 AND 23 * excess * excess >= 4 * 24 * scatter AS volume_burst
FROM (
    SELECT coin, hour, close, average_sentiment, mentions,
        close / nullif(lag(close, 6) OVER recent, 0) - 1 AS price_trend,
        count(mentions) OVER recent = 24 AS filled,
        24 * mentions - sum(mentions) OVER recent AS excess,
        24 * sum(mentions * mentions) OVER recent - sum(mentions) OVER recent * sum(mentions) OVER recent AS scatter
    FROM sentiment_backfill
    WINDOW recent AS (PARTITION BY coin ORDER BY hour ROWS 23 PRECEDING)
)
