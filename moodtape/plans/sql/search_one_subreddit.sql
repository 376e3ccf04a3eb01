-- A run's posts when all coins are searched in one subreddit.
-- needs: recent_feed_posts
WITH kept AS (
    SELECT coin, term_rank, search_term, post_id, title, created_at
    FROM coins, unnest(search_terms) WITH ORDINALITY AS terms(search_term, term_rank), recent_feed_posts
    WHERE search_term <> '' AND lower(subreddit) = 'sidebetslounge' AND regexp_matches(
        lower(coalesce(title, '') || ' ' || coalesce(body, '')),
        '(^|[^a-z0-9])' || regexp_escape(lower(search_term)) || '([^a-z0-9]|$)'
    )
    QUALIFY row_number() OVER (PARTITION BY coin, term_rank ORDER BY created_at DESC, post_id) <= 100
)
SELECT coin, post_id, search_term, title, created_at FROM kept
QUALIFY row_number() OVER (PARTITION BY coin, post_id ORDER BY term_rank) = 1
