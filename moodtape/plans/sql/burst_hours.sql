-- The hours of the backfill in which mentions burst, for each of which a topic is named.
-- needs: backfill_flags
SELECT coin, hour, mentions FROM backfill_flags WHERE volume_burst
