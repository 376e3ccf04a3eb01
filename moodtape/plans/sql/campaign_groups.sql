-- The groups of posts connected by shared links or titles within ten minutes.
-- needs: forum_posts
WITH RECURSIVE marks AS (
    SELECT post_id, created_at, 'link' AS kind, external_url AS mark FROM forum_posts
    UNION ALL
    SELECT post_id, created_at, 'title', lower(trim(title, ' ')) FROM forum_posts
), links AS (
    SELECT one.post_id, other.post_id AS partner
    FROM marks one JOIN marks other USING (kind, mark)
    WHERE mark <> '' AND abs(epoch_us(one.created_at) - epoch_us(other.created_at)) <= 600000000
), reachable AS (
    SELECT post_id, partner FROM links
    UNION
    SELECT reachable.post_id, links.partner FROM reachable JOIN links ON links.post_id = reachable.partner
)
SELECT reachable.post_id, min(partner) AS group_id, count(*) AS group_size, min(created_at) AS started_at
FROM reachable JOIN forum_posts ON forum_posts.post_id = partner
GROUP BY ALL
HAVING group_size >= 3
