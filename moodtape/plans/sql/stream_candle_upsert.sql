-- The current bars with the time at which each was fetched.
-- needs: hourly_bars
SELECT hourly_bars.*, fetched_at
FROM hourly_bars JOIN (
    SELECT coin, hour, max(fetched_at) AS fetched_at
    FROM parse_candles JOIN coins ON pair = binance_pair
    WHERE bar_interval = '1h'
    GROUP BY ALL
) USING (coin, hour)
