-- Every hour of history with the z-score of its mentions and its burst flag.
-- needs: history_flags
SELECT coin, hour, mentions, mentions_zscore, volume_burst FROM history_flags
