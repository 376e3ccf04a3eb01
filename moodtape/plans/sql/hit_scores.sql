-- The lexicon's verdict on the text of every search hit.
WITH texts AS (
    SELECT DISTINCT hit_id, coalesce(title, '') || ' ' || coalesce(body, '') AS text FROM search_hits
), totals AS (
    SELECT hit_id, sum(coalesce(weight, 0)) AS total
    FROM (SELECT hit_id, unnest(regexp_extract_all(lower(left(text, 512)), '[a-z]+')) AS word FROM texts)
    LEFT JOIN lexicon USING (word)
    GROUP BY hit_id
)
SELECT hit_id, text,
    CASE sign(total) WHEN 1 THEN 'positive' WHEN 0 THEN 'neutral' WHEN -1 THEN 'negative' END AS sentiment,
    (abs(total) + 1) / (abs(total) + 2) AS confidence, sign(total)::INT AS sentiment_score
FROM texts LEFT JOIN totals USING (hit_id)
