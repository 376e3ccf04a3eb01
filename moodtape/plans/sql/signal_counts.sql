-- Each coin's hours covered, hours with posts and hours flagged.
-- needs: history_flags
SELECT coin, min(hour) AS first_hour, max(hour) AS last_hour, count(*) AS hours,
    count(*) FILTER (mentions > 0) AS active_hours,
    count(*) FILTER (sentiment_price_divergence) AS divergence_hours,
    count(*) FILTER (volume_burst) AS burst_hours,
    count(*) FILTER (sentiment_price_divergence AND volume_burst) AS both_hours
FROM history_flags
GROUP BY coin
