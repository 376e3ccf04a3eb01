-- The export gives every bar and its sentiment back unchanged.
-- needs: sentiment_backfill
SELECT * FROM sentiment_backfill
