-- The last run's bars with the sentiment of the posts found in the feed.
-- needs: run_bars, search_plan, recent_feed_posts, line_scores
WITH kept AS (
    SELECT DISTINCT coin, post_id, line_id, to_timestamp(floor(epoch(created_at) / 3600) * 3600) AS hour
    FROM search_plan JOIN recent_feed_posts post ON lower(search_plan.subreddit) = lower(post.subreddit)
    WHERE contains(lower(coalesce(title, '') || ' ' || coalesce(body, '')), lower(search_term)) AND regexp_matches(
        lower(coalesce(title, '') || ' ' || coalesce(body, '')),
        '(^|[^a-z0-9])' || regexp_escape(lower(search_term)) || '([^a-z0-9]|$)'
    )
    QUALIFY row_number() OVER (PARTITION BY coin, sub_rank, term_rank ORDER BY created_at DESC, post_id) <= 100
)
SELECT coin, hour, close, coalesce(avg(sentiment_score), 0) AS average_sentiment, count(post_id) AS mentions,
    coalesce(avg(confidence), 0) AS average_confidence
FROM run_bars LEFT JOIN kept USING (coin, hour) LEFT JOIN line_scores USING (line_id)
WHERE is_last
GROUP BY ALL
