-- Each response once, with the reason for which it is unusable, if any.
-- needs: response_candles
WITH candle_values AS (
    SELECT response_id, generate_subscripts(texts, 1) AS place, unnest(texts) AS text
    FROM (SELECT response_id, json_extract_string(candle, '$[*]') AS texts FROM response_candles)
)
SELECT DISTINCT response_id, pair, bar_interval, fetched_at,
    CASE
        WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
        WHEN CASE WHEN json_valid(payload) THEN json_type(payload) END IS DISTINCT FROM 'ARRAY' THEN 'not_an_array'
        WHEN response_id IN (
            SELECT response_id FROM response_candles WHERE json_array_length(candle) IS DISTINCT FROM 12
        ) THEN 'bad_shape'
        WHEN response_id IN (
            SELECT response_id FROM candle_values
            WHERE place <= 11 AND CASE
                WHEN place IN (1, 7, 9) THEN regexp_full_match(text, '[+-]?\d+')
                ELSE regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                    AND isfinite(try_cast(text AS DOUBLE))
            END IS NOT TRUE
        ) THEN 'bad_number'
    END AS reason
FROM candle_responses
