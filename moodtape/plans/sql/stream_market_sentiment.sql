-- Once both streams are drained, their table is the backfill's.
-- needs: sentiment_backfill
SELECT coin, hour, close, average_sentiment, mentions, average_confidence FROM sentiment_backfill
