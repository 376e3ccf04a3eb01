-- Each coin's 500 newest bars.
-- needs: hourly_bars
SELECT * FROM hourly_bars QUALIFY row_number() OVER (PARTITION BY coin ORDER BY hour DESC) <= 500
