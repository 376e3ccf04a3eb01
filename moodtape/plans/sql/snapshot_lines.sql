-- The non-empty lines after the header of each stored file, with their fields in every type.
WITH split_files AS (
    SELECT object_key, regexp_split_to_array(body, '\r?\n') AS lines
    FROM snapshot_files WHERE regexp_matches(object_key, '^sentiment/[^/]+/')
), numbered AS (
    SELECT object_key, string_split(lines[1], ',') AS header, generate_subscripts(lines, 1)::INT AS line_no,
        unnest(lines) AS line
    FROM split_files
), typed AS (
    SELECT *,
        [CASE WHEN regexp_full_match(field, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?[+-]\d\d:\d\d')
            THEN try_cast(field AS TIMESTAMPTZ) END FOR field IN texts] AS times,
        [CASE WHEN regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(try_cast(field AS DOUBLE)) THEN field::DOUBLE END FOR field IN texts] AS numbers
    FROM (SELECT *, string_split(line, ',') AS texts FROM numbered WHERE line_no > 1 AND line <> '')
)
SELECT *, [CASE WHEN number = floor(number) THEN try_cast(number AS BIGINT) END FOR number IN numbers] AS counts,
    CASE WHEN len(texts) = len(header) THEN times[list_position(header, 'hour')] END AS hour
FROM typed
