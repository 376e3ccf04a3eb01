-- Each snapshot's rows before and after the superseded ones are dropped.
SELECT coin, snapshot_ts, count(*) AS rows_before,
    count(DISTINCT hour) FILTER (last_old IS NULL OR snapshot_ts >= last_old) AS rows_after
FROM (
    SELECT *, max(snapshot_ts) FILTER (snapshot_ts <= TIMESTAMPTZ '2025-10-18 00:00:00+00')
        OVER (PARTITION BY coin, hour) AS last_old
    FROM snapshot_rows
)
GROUP BY coin, snapshot_ts
