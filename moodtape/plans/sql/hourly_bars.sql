-- The newest 1h candle of each coin and hour.
-- needs: parse_candles
SELECT coin, open_time, open, high, low, close, volume, close_time, quote_asset_volume, number_of_trades,
    taker_buy_base_volume, taker_buy_quote_volume, "ignore", hour
FROM parse_candles JOIN coins ON pair = binance_pair
WHERE bar_interval = '1h'
QUALIFY row_number() OVER (PARTITION BY coin, hour ORDER BY fetched_at DESC, response_id DESC, position DESC) = 1
