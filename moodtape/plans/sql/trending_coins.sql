-- Per day, the ten coins whose mentions grew most.
-- needs: coin_posts
WITH daily AS (
    SELECT timezone('America/New_York', created_at)::DATE AS day, coin, count(*) AS mentions
    FROM coin_posts WHERE created_at IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT today.*, coalesce(eve.mentions, 0) AS previous_mentions
    FROM daily today LEFT JOIN daily eve ON eve.coin = today.coin AND eve.day = today.day - 1
)
SELECT day, row_number() OVER (PARTITION BY day ORDER BY mentions - previous_mentions DESC, coin)::INT AS position,
    coin, mentions, previous_mentions, mentions / sum(mentions) OVER (PARTITION BY day) AS share
FROM compared
QUALIFY position <= 10
