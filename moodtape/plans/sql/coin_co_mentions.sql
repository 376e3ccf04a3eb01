-- The pairs of coins that share posts.
WITH found AS (
    SELECT *, count(*) OVER (PARTITION BY coin) AS posts FROM (SELECT DISTINCT coin, post_id FROM search_hits)
)
SELECT one.coin AS coin_a, other.coin AS coin_b, count(*) AS shared_posts, one.posts AS posts_a,
    other.posts AS posts_b, count(*) / (one.posts + other.posts - count(*)) AS overlap
FROM found one JOIN found other ON one.post_id = other.post_id AND one.coin < other.coin
GROUP BY one.coin, other.coin, one.posts, other.posts
