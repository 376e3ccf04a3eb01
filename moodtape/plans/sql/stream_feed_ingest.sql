-- Once drained, the stream's table holds each coin's first hit on the current version of a post.
-- needs: search_posts
SELECT coin, post_id, search_term, title, num_comments, parse_posts.created_at
FROM search_posts JOIN parse_posts USING (post_id)
WHERE first_hit
