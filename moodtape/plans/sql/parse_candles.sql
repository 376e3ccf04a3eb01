-- One typed row per candle of a good response.
-- needs: checked_responses
SELECT response_id, pair, bar_interval, fetched_at, position,
    timezone('UTC', epoch_ms((candle ->> 0)::BIGINT)) AS open_time,
    (candle ->> 1)::DOUBLE AS open,
    (candle ->> 2)::DOUBLE AS high,
    (candle ->> 3)::DOUBLE AS low,
    (candle ->> 4)::DOUBLE AS close,
    (candle ->> 5)::DOUBLE AS volume,
    timezone('UTC', epoch_ms((candle ->> 6)::BIGINT)) AS close_time,
    (candle ->> 7)::DOUBLE AS quote_asset_volume,
    (candle ->> 8)::BIGINT AS number_of_trades,
    (candle ->> 9)::DOUBLE AS taker_buy_base_volume,
    (candle ->> 10)::DOUBLE AS taker_buy_quote_volume,
    candle ->> 11 AS "ignore",
    to_timestamp(floor(epoch(close_time) / 3600) * 3600) AS hour
FROM checked_responses JOIN response_candles USING (response_id)
WHERE reason IS NULL
