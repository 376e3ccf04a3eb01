-- Once drained, the stream's alerts are the batch result.
-- needs: flagged_hours
SELECT * FROM flagged_hours
