-- Each logged call once, with the score, sentiment and reasoning of a valid reply.
SELECT *, CASE WHEN reasoning IS NOT NULL THEN
    CASE sentiment WHEN 'positive' THEN 1 WHEN 'neutral' THEN 0 WHEN 'negative' THEN -1 END
END AS score
FROM (
    SELECT DISTINCT *,
        CASE WHEN json_valid(reply) THEN reply ->> 'sentiment' END AS sentiment,
        CASE WHEN json_valid(reply) THEN reply ->> 'reasoning' END AS reasoning
    FROM persona_replies
)
