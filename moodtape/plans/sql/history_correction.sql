-- The hours of the backfill that the last run's snapshot lacks or has otherwise.
-- needs: sentiment_backfill, sentiment_run
SELECT coin, hour, format('sentiment/{0}/dt=2025-12-15/{0}_20251215T000000Z.csv', coin) AS object_key,
    CASE WHEN saved.mentions IS NULL THEN 'missing' ELSE 'stale' END AS reason,
    truth.close, truth.average_sentiment, truth.mentions, truth.average_confidence
FROM sentiment_backfill AS truth LEFT JOIN sentiment_run AS saved USING (coin, hour)
WHERE abs(truth.average_sentiment - saved.average_sentiment) > 1e-9
    OR abs(truth.average_confidence - saved.average_confidence) > 1e-9
    OR (truth.open_time, truth.open, truth.high, truth.low, truth.close, truth.volume, truth.close_time,
        truth.quote_asset_volume, truth.number_of_trades, truth.taker_buy_base_volume, truth.taker_buy_quote_volume,
        truth.mentions)
    IS DISTINCT FROM (saved.open_time, saved.open, saved.high, saved.low, saved.close, saved.volume, saved.close_time,
        saved.quote_asset_volume, saved.number_of_trades, saved.taker_buy_base_volume, saved.taker_buy_quote_volume,
        saved.mentions)
