-- Every hour of history with its place in the coin's series and its next return.
-- needs: latest_history
SELECT coin, hour, close, average_sentiment, mentions, row_number() OVER by_hour AS place,
    lead(hour) OVER by_hour AS next_hour, lead(close) OVER by_hour / nullif(close, 0) - 1 AS next_return
FROM latest_history
WINDOW by_hour AS (PARTITION BY coin ORDER BY hour)
