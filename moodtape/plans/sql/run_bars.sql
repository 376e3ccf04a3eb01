-- Each coin's hundred newest bars, as each run sees them.
-- needs: run_times, parse_candles
SELECT run_time, is_last, coin,
    open_time, open, high, low, close, volume, close_time, quote_asset_volume, number_of_trades,
    taker_buy_base_volume, taker_buy_quote_volume, "ignore", hour
FROM (
    SELECT * FROM parse_candles JOIN coins ON pair = binance_pair JOIN run_times ON fetched_at <= run_time
    WHERE bar_interval = '1h'
    QUALIFY row_number() OVER (
        PARTITION BY run_time, coin, hour ORDER BY fetched_at DESC, response_id DESC, position DESC
    ) = 1
)
QUALIFY row_number() OVER (PARTITION BY run_time, coin ORDER BY hour DESC) <= 100
