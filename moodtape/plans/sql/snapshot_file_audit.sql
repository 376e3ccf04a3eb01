-- The state of each stored file.
-- needs: snapshot_lines
SELECT object_key,
    CASE
        WHEN NOT regexp_matches(object_key, '^sentiment/[^/]+/') THEN 'foreign'
        WHEN body = '' THEN 'empty'
        WHEN NOT list_contains(string_split(regexp_split_to_array(body, '\r?\n')[1], ','), 'hour') THEN 'no_hour_column'
        WHEN rejected > 0 THEN 'damaged'
        WHEN good IS NULL THEN 'no_rows'
        ELSE 'ok'
    END AS state,
    coalesce(good, 0) AS good_lines, coalesce(rejected, 0) AS rejected_lines, first_hour, last_hour
FROM snapshot_files LEFT JOIN (
    SELECT object_key, count(hour) AS good, count(*) - count(hour) AS rejected,
        min(hour) AS first_hour, max(hour) AS last_hour
    FROM snapshot_lines WHERE list_contains(header, 'hour') GROUP BY object_key
) USING (object_key)
