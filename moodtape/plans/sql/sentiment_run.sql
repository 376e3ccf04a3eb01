-- The last run's snapshot.
-- needs: run_hours
SELECT * EXCLUDE (run_time, is_last) FROM run_hours WHERE is_last
