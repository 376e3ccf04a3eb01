-- The keys of the ten standard personas.
SELECT unnest([
    'diamond_hands_maximalist', 'doomer_bear', 'quant_analyst', 'degen_gambler', 'institutional_skeptic',
    'newbie_retail', 'conspiracy_theorist', 'influencer_hype', 'regulatory_hawk', 'contrarian'
]) AS persona
