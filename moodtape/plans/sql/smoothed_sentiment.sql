-- For every hour, the faded sum and weighted mean over all of the coin's rows up to it.
-- needs: latest_history
WITH weighted AS (
    SELECT own.coin, own.hour, past.average_sentiment,
        past.mentions * pow(0.5, (epoch(own.hour) - epoch(past.hour)) / 3600 / 12) AS weight
    FROM latest_history own LEFT JOIN (FROM latest_history WHERE mentions > 0 AND average_sentiment IS NOT NULL) past
        ON past.coin = own.coin AND past.hour <= own.hour
)
SELECT coin, hour, coalesce(sum(weight), 0) AS attention,
    sum(weight * average_sentiment) / sum(weight) AS smoothed_sentiment
FROM weighted
GROUP BY ALL
