-- The raw candles of every response whose payload is a JSON array.
SELECT response_id, generate_subscripts(candles, 1)::INT AS position, unnest(candles) AS candle
FROM (
    SELECT DISTINCT response_id, CASE WHEN json_valid(payload) THEN json_extract(payload, '$[*]') END AS candles
    FROM candle_responses
)
