-- The unusable responses, and whether a later good one covers the same market.
-- needs: checked_responses
SELECT *, EXISTS (
    SELECT 1 FROM checked_responses good
    WHERE good.reason IS NULL AND good.pair = bad.pair AND good.bar_interval = bad.bar_interval
        AND good.fetched_at > bad.fetched_at
) AS refetched
FROM checked_responses bad
WHERE reason IS NOT NULL
