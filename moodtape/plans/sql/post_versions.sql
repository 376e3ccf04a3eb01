-- One typed row per accepted line of the feed.
SELECT line_id, received_at, doc ->> 'id' AS post_id, doc ->> 'subreddit' AS subreddit, doc ->> 'title' AS title,
    doc ->> 'selftext' AS body,
    CASE WHEN json_type(doc, '$.num_comments') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(doc ->> 'num_comments' AS BIGINT) END AS num_comments,
    CASE WHEN json_type(doc, '$.created_utc') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN to_timestamp((doc ->> 'created_utc')::DOUBLE) END AS created_at,
    'https://forum.example' || (doc ->> 'permalink') AS reddit_url, doc ->> 'url' AS external_url
FROM (SELECT DISTINCT line_id, received_at, CASE WHEN json_valid(payload) THEN payload END AS doc FROM feed_lines)
WHERE (doc ->> 'id') <> '' AND json_type(doc, '$.id') NOT IN ('OBJECT', 'ARRAY')
