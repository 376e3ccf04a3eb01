-- The posts of the search and of the feed, the search winning where both have one.
-- needs: coin_posts, search_posts
WITH fed AS (
    SELECT coin, post_id, search_term, title, num_comments, parse_posts.created_at
    FROM search_posts JOIN parse_posts USING (post_id)
    WHERE first_hit
)
SELECT coin, post_id, CASE WHEN fed.post_id IS NULL THEN 'search' ELSE 'both' END AS found_by,
    hit.search_term, hit.title, hit.num_comments, hit.created_at, fetched_at
FROM coin_posts hit LEFT JOIN fed USING (coin, post_id)
UNION ALL
SELECT coin, post_id, 'feed', search_term, title, num_comments, created_at, NULL
FROM fed ANTI JOIN coin_posts USING (coin, post_id)
