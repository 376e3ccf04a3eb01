-- One typed row per readable line of the stored files.
-- needs: snapshot_lines
SELECT object_key, line_no, split_part(object_key, '/', 2) AS coin,
    timezone('UTC', try_strptime(regexp_extract(object_key, '_(\d{8}T\d{6})Z\.csv$', 1), '%Y%m%dT%H%M%S'))
        AS snapshot_ts,
    times[list_position(header, 'open_time')] AS open_time,
    numbers[list_position(header, 'open')] AS open,
    numbers[list_position(header, 'high')] AS high,
    numbers[list_position(header, 'low')] AS low,
    numbers[list_position(header, 'close')] AS close,
    numbers[list_position(header, 'volume')] AS volume,
    times[list_position(header, 'close_time')] AS close_time,
    numbers[list_position(header, 'quote_asset_volume')] AS quote_asset_volume,
    counts[list_position(header, 'number_of_trades')] AS number_of_trades,
    numbers[list_position(header, 'taker_buy_base_volume')] AS taker_buy_base_volume,
    numbers[list_position(header, 'taker_buy_quote_volume')] AS taker_buy_quote_volume,
    nullif(texts[list_position(header, 'ignore')], '') AS "ignore",
    hour,
    numbers[list_position(header, 'average_sentiment')] AS average_sentiment,
    counts[list_position(header, 'mentions')] AS mentions,
    numbers[list_position(header, 'average_confidence')] AS average_confidence
FROM snapshot_lines
WHERE hour IS NOT NULL
