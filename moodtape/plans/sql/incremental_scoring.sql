-- The final scores, and in how many of three loads a post's text was new.
-- needs: score_sentiment
WITH after_load AS (
    SELECT coin, post_id, load_end, left(coalesce(title, '') || ' ' || coalesce(body, ''), 512) AS seen
    FROM search_hits JOIN (
        VALUES (TIMESTAMPTZ '2025-11-24 00:00:00+00'), (TIMESTAMPTZ '2025-12-05 00:00:00+00'), (TIMESTAMPTZ 'infinity')
    ) loads(load_end) ON fetched_at < load_end
    QUALIFY row_number() OVER (PARTITION BY coin, post_id, load_end ORDER BY fetched_at DESC, hit_id) = 1
), classified AS (
    SELECT coin, post_id FROM after_load
    QUALIFY seen IS DISTINCT FROM lag(seen) OVER (PARTITION BY coin, post_id ORDER BY load_end)
)
SELECT coin, post_id, sentiment, confidence, sentiment_score, count(*)::INT AS times_scored
FROM score_sentiment JOIN classified USING (coin, post_id)
GROUP BY ALL
