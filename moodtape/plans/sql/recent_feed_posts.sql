-- The feed's posts of the last month, as a run sees them.
-- needs: post_versions
SELECT * FROM (
    SELECT * FROM post_versions WHERE received_at <= TIMESTAMPTZ '2025-12-07 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at DESC, line_id DESC) = 1
)
WHERE created_at > TIMESTAMPTZ '2025-11-07 00:00:00+00' AND created_at <= TIMESTAMPTZ '2025-12-07 00:00:00+00'
