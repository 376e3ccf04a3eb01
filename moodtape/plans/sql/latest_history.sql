-- The latest saved row of each coin and hour, with finite values.
SELECT * REPLACE (
    CASE WHEN isfinite(open) THEN open END AS open,
    CASE WHEN isfinite(high) THEN high END AS high,
    CASE WHEN isfinite(low) THEN low END AS low,
    CASE WHEN isfinite(close) THEN close END AS close,
    CASE WHEN isfinite(volume) THEN volume END AS volume,
    CASE WHEN isfinite(quote_asset_volume) THEN quote_asset_volume END AS quote_asset_volume,
    CASE WHEN isfinite(taker_buy_base_volume) THEN taker_buy_base_volume END AS taker_buy_base_volume,
    CASE WHEN isfinite(taker_buy_quote_volume) THEN taker_buy_quote_volume END AS taker_buy_quote_volume,
    CASE WHEN isfinite(average_sentiment) THEN average_sentiment END AS average_sentiment,
    CASE WHEN isfinite(average_confidence) THEN average_confidence END AS average_confidence
)
FROM snapshot_rows
QUALIFY row_number() OVER (PARTITION BY coin, hour ORDER BY snapshot_ts DESC) = 1
