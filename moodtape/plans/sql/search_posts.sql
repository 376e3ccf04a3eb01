-- Every search with every feed post that it finds.
-- needs: search_plan, parse_posts
SELECT search_plan.*, post_id, created_at,
    row_number() OVER (PARTITION BY coin, post_id ORDER BY sub_rank, term_rank) = 1 AS first_hit
FROM search_plan JOIN parse_posts ON lower(search_plan.subreddit) = lower(parse_posts.subreddit)
    AND contains(lower(coalesce(title, '') || ' ' || coalesce(body, '')), lower(search_term))
    AND regexp_matches(
        lower(coalesce(title, '') || ' ' || coalesce(body, '')),
        '(^|[^a-z0-9])' || regexp_escape(lower(search_term)) || '([^a-z0-9]|$)'
    )
