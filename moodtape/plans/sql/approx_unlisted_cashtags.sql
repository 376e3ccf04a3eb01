-- The unlisted tags that make up at least 0.5% of all such tags' posts.
-- needs: parse_posts
WITH tagged AS (
    SELECT post_id,
        unnest(regexp_extract_all(lower(coalesce(title, '') || ' ' || coalesce(body, '')), '\$([a-z0-9]+)', 1)) AS tag
    FROM parse_posts
)
SELECT tag, count(DISTINCT post_id) AS posts
FROM tagged
WHERE regexp_full_match(tag, '[a-z]{2,6}') AND tag NOT IN (SELECT lower(symbol) FROM coins)
GROUP BY tag
QUALIFY 200 * posts >= sum(posts) OVER ()
