-- The failures of calls to the judge by hour.
-- needs: checked_replies
SELECT to_timestamp(floor(epoch(replied_at) / 3600) * 3600) AS hour, count(*) AS calls,
    count(*) FILTER (reply IS NULL) AS unanswered, count(reply) FILTER (score IS NULL) AS invalid,
    (unanswered + invalid) / calls AS failure_rate, count(DISTINCT post_id) FILTER (score IS NULL) AS posts_affected,
    2 * (unanswered + invalid) >= calls AS outage
FROM checked_replies
GROUP BY 1
