-- The outline of the file that holds each coin's history.
-- needs: latest_history
WITH printed AS (
    SELECT coin, hour, timezone('America/New_York', hour) AS clock,
        strftime(clock, '%Y-%m-%d %H:%M:%S') || printf('-%02d:00', date_diff('hour', clock, timezone('UTC', hour)))
            AS text
    FROM latest_history
)
SELECT format('sentiment/{0}/dt=2025-10-20/{0}_20251020T023000Z.csv', coin) AS object_key, coin,
    'open_time,open,high,low,close,volume,close_time,quote_asset_volume,number_of_trades,taker_buy_base_volume,'
        || 'taker_buy_quote_volume,ignore,hour,average_sentiment,mentions,average_confidence' AS header,
    count(*) AS data_lines, arg_min(text, hour) AS first_hour, arg_max(text, hour) AS last_hour
FROM printed
GROUP BY coin
