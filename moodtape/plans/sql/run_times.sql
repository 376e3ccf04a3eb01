-- The times of the scheduled runs; the last is that of the single runs.
SELECT unnest([
    TIMESTAMPTZ '2025-12-03 00:00:00+00', TIMESTAMPTZ '2025-12-05 00:00:00+00', TIMESTAMPTZ '2025-12-07 00:00:00+00'
]) AS run_time, unnest([false, false, true]) AS is_last
