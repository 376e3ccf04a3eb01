-- How often each burst window and threshold fires.
-- needs: history_returns
WITH windows AS (
    SELECT own.coin, own.hour, own.next_return, window_rows,
        count(past.mentions) = window_rows AND min(past.mentions) < max(past.mentions) AS scored,
        window_rows * own.mentions - sum(past.mentions) AS excess,
        window_rows * sum(past.mentions * past.mentions) - sum(past.mentions) * sum(past.mentions) AS scatter
    FROM (VALUES (12), (24), (72)) lengths(window_rows), history_returns own, history_returns past
    WHERE past.coin = own.coin AND past.place BETWEEN own.place - window_rows + 1 AND own.place
    GROUP BY own.coin, own.hour, own.next_return, own.mentions, window_rows
), alarms AS (
    SELECT *, scored AND excess > 0
        AND (window_rows - 1) * excess * excess >= z_threshold * z_threshold * window_rows * scatter AS burst
    FROM windows, (VALUES (2), (3), (4)) thresholds(z_threshold)
)
SELECT coin, window_rows, z_threshold, count(*) FILTER (scored) AS scored_hours, count(*) FILTER (burst) AS bursts,
    avg(abs(next_return)) FILTER (burst) AS mean_abs_return
FROM alarms
GROUP BY ALL
