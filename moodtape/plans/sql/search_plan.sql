-- One search per coin, subreddit and term.
SELECT coin, sub_rank::INT AS sub_rank, term_rank::INT AS term_rank, subreddit, search_term
FROM coins,
    unnest(subreddits) WITH ORDINALITY AS forums(subreddit, sub_rank),
    unnest(search_terms) WITH ORDINALITY AS terms(search_term, term_rank)
WHERE subreddit <> '' AND search_term <> ''
