-- Each coin's hours covered and hours with posts.
-- needs: signal_counts
SELECT coin, first_hour, last_hour, hours, active_hours FROM signal_counts
