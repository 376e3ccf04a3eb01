-- The standard panel's judgements of every search hit, side by side.
-- needs: hit_judgements, standard_panel
SELECT hit_id,
    any_value(sentiment) FILTER (persona = 'diamond_hands_maximalist') AS diamond_hands_maximalist_sentiment,
    any_value(score) FILTER (persona = 'diamond_hands_maximalist') AS diamond_hands_maximalist_score,
    any_value(reasoning) FILTER (persona = 'diamond_hands_maximalist') AS diamond_hands_maximalist_reasoning,
    any_value(sentiment) FILTER (persona = 'doomer_bear') AS doomer_bear_sentiment,
    any_value(score) FILTER (persona = 'doomer_bear') AS doomer_bear_score,
    any_value(reasoning) FILTER (persona = 'doomer_bear') AS doomer_bear_reasoning,
    any_value(sentiment) FILTER (persona = 'quant_analyst') AS quant_analyst_sentiment,
    any_value(score) FILTER (persona = 'quant_analyst') AS quant_analyst_score,
    any_value(reasoning) FILTER (persona = 'quant_analyst') AS quant_analyst_reasoning,
    any_value(sentiment) FILTER (persona = 'degen_gambler') AS degen_gambler_sentiment,
    any_value(score) FILTER (persona = 'degen_gambler') AS degen_gambler_score,
    any_value(reasoning) FILTER (persona = 'degen_gambler') AS degen_gambler_reasoning,
    any_value(sentiment) FILTER (persona = 'institutional_skeptic') AS institutional_skeptic_sentiment,
    any_value(score) FILTER (persona = 'institutional_skeptic') AS institutional_skeptic_score,
    any_value(reasoning) FILTER (persona = 'institutional_skeptic') AS institutional_skeptic_reasoning,
    any_value(sentiment) FILTER (persona = 'newbie_retail') AS newbie_retail_sentiment,
    any_value(score) FILTER (persona = 'newbie_retail') AS newbie_retail_score,
    any_value(reasoning) FILTER (persona = 'newbie_retail') AS newbie_retail_reasoning,
    any_value(sentiment) FILTER (persona = 'conspiracy_theorist') AS conspiracy_theorist_sentiment,
    any_value(score) FILTER (persona = 'conspiracy_theorist') AS conspiracy_theorist_score,
    any_value(reasoning) FILTER (persona = 'conspiracy_theorist') AS conspiracy_theorist_reasoning,
    any_value(sentiment) FILTER (persona = 'influencer_hype') AS influencer_hype_sentiment,
    any_value(score) FILTER (persona = 'influencer_hype') AS influencer_hype_score,
    any_value(reasoning) FILTER (persona = 'influencer_hype') AS influencer_hype_reasoning,
    any_value(sentiment) FILTER (persona = 'regulatory_hawk') AS regulatory_hawk_sentiment,
    any_value(score) FILTER (persona = 'regulatory_hawk') AS regulatory_hawk_score,
    any_value(reasoning) FILTER (persona = 'regulatory_hawk') AS regulatory_hawk_reasoning,
    any_value(sentiment) FILTER (persona = 'contrarian') AS contrarian_sentiment,
    any_value(score) FILTER (persona = 'contrarian') AS contrarian_score,
    any_value(reasoning) FILTER (persona = 'contrarian') AS contrarian_reasoning,
    CASE WHEN count(*) = 10 THEN max(score) - min(score) END AS persona_divergence
FROM hit_judgements JOIN standard_panel USING (persona)
GROUP BY hit_id
