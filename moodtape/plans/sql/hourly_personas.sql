-- The personas' logged verdicts by coin and hour.
-- needs: coin_posts, persona_divergence
SELECT coin, hour,
    avg(score) FILTER (persona = 'diamond_hands_maximalist') AS diamond_hands_maximalist_avg_score,
    avg(score) FILTER (persona = 'doomer_bear') AS doomer_bear_avg_score,
    avg(score) FILTER (persona = 'quant_analyst') AS quant_analyst_avg_score,
    avg(score) FILTER (persona = 'degen_gambler') AS degen_gambler_avg_score,
    avg(score) FILTER (persona = 'institutional_skeptic') AS institutional_skeptic_avg_score,
    avg(score) FILTER (persona = 'newbie_retail') AS newbie_retail_avg_score,
    avg(score) FILTER (persona = 'conspiracy_theorist') AS conspiracy_theorist_avg_score,
    avg(score) FILTER (persona = 'influencer_hype') AS influencer_hype_avg_score,
    avg(score) FILTER (persona = 'regulatory_hawk') AS regulatory_hawk_avg_score,
    avg(score) FILTER (persona = 'contrarian') AS contrarian_avg_score,
    any_value(divergence) AS persona_divergence_avg, count(DISTINCT post_id) AS mentions
FROM coin_posts JOIN persona_verdicts USING (post_id) JOIN (
    SELECT coin, hour, avg(persona_divergence) AS divergence
    FROM coin_posts JOIN persona_divergence USING (post_id)
    GROUP BY ALL
) USING (coin, hour)
GROUP BY coin, hour
