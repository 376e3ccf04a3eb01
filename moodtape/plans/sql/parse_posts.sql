-- The newest version of each post in the feed.
-- needs: post_versions
SELECT * EXCLUDE (line_id, received_at) FROM post_versions
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at DESC, line_id DESC) = 1
