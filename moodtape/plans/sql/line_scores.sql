-- The lexicon's verdict on the text of every accepted feed line.
-- needs: post_versions
WITH texts AS (
    SELECT DISTINCT line_id, coalesce(title, '') || ' ' || coalesce(body, '') AS text FROM post_versions
), totals AS (
    SELECT line_id, sum(coalesce(weight, 0)) AS total
    FROM (SELECT line_id, unnest(regexp_extract_all(lower(left(text, 512)), '[a-z]+')) AS word FROM texts)
    LEFT JOIN lexicon USING (word)
    GROUP BY line_id
)
SELECT line_id, text,
    CASE sign(total) WHEN 1 THEN 'positive' WHEN 0 THEN 'neutral' WHEN -1 THEN 'negative' END AS sentiment,
    (abs(total) + 1) / (abs(total) + 2) AS confidence, sign(total)::INT AS sentiment_score
FROM texts LEFT JOIN totals USING (line_id)
