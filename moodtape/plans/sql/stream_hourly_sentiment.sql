-- Once drained, the stream's table is the batch result.
-- needs: hourly_sentiment
SELECT * FROM hourly_sentiment
