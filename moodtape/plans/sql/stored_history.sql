-- The last line of each coin and hour in the stored files' listing order.
-- needs: read_snapshots
SELECT * FROM read_snapshots
QUALIFY row_number() OVER (PARTITION BY coin, hour ORDER BY object_key DESC, line_no DESC) = 1
