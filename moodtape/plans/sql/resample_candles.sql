-- Quarter-hour candles rolled up to hours, beside the exchange's own hourly close.
-- needs: parse_candles
WITH quarters AS (
    SELECT * FROM parse_candles WHERE bar_interval = '15m'
    QUALIFY row_number() OVER (
        PARTITION BY pair, open_time ORDER BY fetched_at DESC, response_id DESC, position DESC
    ) = 1
), wholes AS (
    SELECT pair, hour, close AS exchange_close FROM parse_candles WHERE bar_interval = '1h'
    QUALIFY row_number() OVER (PARTITION BY pair, hour ORDER BY fetched_at DESC, response_id DESC, position DESC) = 1
)
SELECT pair, hour, count(*) AS candles, first(open ORDER BY open_time) AS open, max(high) AS high, min(low) AS low,
    last(close ORDER BY open_time) AS close, sum(volume) AS volume,
    sum(number_of_trades)::BIGINT AS number_of_trades, any_value(exchange_close) AS exchange_close
FROM quarters LEFT JOIN wholes USING (pair, hour)
GROUP BY pair, hour
