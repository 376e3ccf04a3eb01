-- The hours on which the direction model is tested, and whether the price rose after each.
-- needs: history_samples
SELECT coin, hour, y > 0 AS went_up FROM history_samples WHERE hour >= TIMESTAMPTZ '2025-10-17 00:00:00+00'
