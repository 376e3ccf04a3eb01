-- Each persona's word count on the text of every search hit on which it does not fail.
WITH counts AS (
    SELECT hit_id, persona,
        len(list_filter(words, lambda word: list_contains(bullish_words, word))) AS bullish,
        len(list_filter(words, lambda word: list_contains(bearish_words, word))) AS bearish
    FROM personas, (
        SELECT DISTINCT hit_id,
            regexp_extract_all(lower(left(coalesce(title, '') || ' ' || coalesce(body, ''), 2000)), '[a-z]+') AS words
        FROM search_hits
    )
    WHERE len(words) > 0 AND NOT list_contains(words, refusal_word)
)
SELECT hit_id, persona, sign(bullish - bearish)::INT AS score,
    CASE score WHEN 1 THEN 'positive' WHEN 0 THEN 'neutral' ELSE 'negative' END AS sentiment,
    format('I count {} bullish and {} bearish words.', bullish, bearish) AS reasoning
FROM counts
