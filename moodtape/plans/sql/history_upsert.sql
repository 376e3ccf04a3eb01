-- History after the stored files are merged into it.
-- needs: latest_history, read_snapshots
SELECT * EXCLUDE (is_stored, object_key, line_no),
    CASE
        WHEN is_stored THEN 'kept'
        WHEN bool_or(is_stored) OVER (PARTITION BY coin, hour) THEN 'replaced'
        ELSE 'inserted'
    END AS outcome
FROM (
    SELECT *, true AS is_stored FROM latest_history
    UNION ALL BY NAME
    SELECT *, false AS is_stored FROM read_snapshots
)
QUALIFY row_number() OVER (
    PARTITION BY coin, hour ORDER BY snapshot_ts DESC NULLS LAST, is_stored DESC, object_key DESC, line_no DESC
) = 1
