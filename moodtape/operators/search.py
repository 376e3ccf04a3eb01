"""Match feed posts against the search terms of all catalog coins at once."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc,
    broadcast,
    col,
    count_if,
    explode,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_extract_all,
    row_number,
)

from moodtape.functions.text import compose_text, mentions_term
from moodtape.operators.posts import is_recent, limit_posts_per_search
from moodtape.operators.ranking import first_row_per_key
from moodtape.sources.workspace import materialize

SEARCH_COLUMNS = ("coin", "sub_rank", "term_rank", "subreddit", "search_term")
MAX_BROADCAST_BYTES = 64 * 1024 * 1024
_ROW_OVERHEAD_BYTES = 100


def select_coins(catalog: DataFrame, coins: Sequence[str] | None) -> DataFrame:
    """Filter the catalog to ``coins``, or return all rows for ``None``. Raise ``ValueError`` for unknown coins."""
    if coins is None:
        return catalog
    selected = catalog.filter(col("coin").isin(list(coins)))
    unknown_coins = find_missing_coins(selected, coins)
    if unknown_coins:
        raise ValueError(f"The catalog lacks these coins: {', '.join(unknown_coins)}")
    return selected


def find_missing_coins(df: DataFrame, coins: Sequence[str]) -> list[str]:
    """Return the ``coins`` that are absent from ``df``. Collects at most one row per requested coin to the driver."""
    present = (
        df.filter(col("coin").isin(list(coins))).select("coin").distinct().collect()
    )
    return sorted(set(coins) - {row.coin for row in present})


def search_plan(
    catalog: DataFrame, coins: Sequence[str] | None = None, subreddit: str | None = None
) -> DataFrame:
    """Build one search per coin, subreddit and term, ranked by 1-based position in the catalog's lists.

    ``subreddit`` overrides every coin's subreddit list. Null and empty entries are skipped without shifting ranks.
    """
    subreddits = array(lit(subreddit)) if subreddit else col("subreddits")
    return (
        select_coins(catalog, coins)
        .select(
            "coin",
            "search_terms",
            posexplode(subreddits).alias("sub_rank", "subreddit"),
        )
        .select("*", posexplode("search_terms").alias("term_rank", "search_term"))
        .filter((col("subreddit") != "") & (col("search_term") != ""))
        .withColumns(
            {"sub_rank": col("sub_rank") + 1, "term_rank": col("term_rank") + 1}
        )
        .select(*SEARCH_COLUMNS)
    )


def _tokenize(lower_text: str, with_symbols: bool = True) -> Column:
    """Split text into distinct tokens: alphanumeric runs and, optionally, each remaining character.

    Any text that mentions a term contains all of that term's tokens.
    """
    pattern = "[a-z0-9]+|[^a-z0-9]" if with_symbols else "[a-z0-9]+"
    return array_distinct(regexp_extract_all(lower_text, lit(pattern), 0))


def _has_word(lower_text: Column) -> Column:
    return lower_text.rlike("[a-z0-9]")


def _index_by_token(plan: DataFrame) -> DataFrame:
    """Index each search by one token of its term, preferring words and then the token shared by the fewest terms."""
    searches = plan.withColumns(
        {"_forum": lower("subreddit"), "_term": lower("search_term")}
    )
    tokens = (
        searches.select("_term")
        .distinct()
        .withColumn("_token", explode(_tokenize("_term")))
    )
    tokens_with_counts = tokens.join(tokens.groupBy("_token").count(), "_token")
    order_by = [
        _has_word(col("_token")).desc(),
        asc("count"),
        length("_token").desc(),
        asc("_token"),
    ]
    return searches.join(
        first_row_per_key(tokens_with_counts, ["_term"], order_by).drop("count"),
        "_term",
    )


@dataclass(frozen=True)
class SearchIndex:
    """Inverted index of a plan's searches, keyed by subreddit and token.

    Every coin searches the same large subreddit, so testing each term against each post would be O(posts * coins).
    Instead, a post's tokens are looked up in the index and only the candidates are checked against the text.
    """

    entries: DataFrame
    fits_broadcast: bool
    has_wordless_terms: bool

    @classmethod
    def build(
        cls, plan: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ) -> Self:
        """Build the index and check whether it fits in a broadcast, since it grows with the catalog."""
        text_bytes = (
            octet_length("coin")
            + 2 * octet_length("subreddit")
            + 3 * octet_length("search_term")
        )
        wordless_count = count_if(~_has_word(lower("search_term")))
        size_bytes, num_wordless_terms = plan.agg(
            F.sum(text_bytes + _ROW_OVERHEAD_BYTES), wordless_count
        ).first()
        return cls(
            _index_by_token(plan),
            (size_bytes or 0) <= max_broadcast_bytes,
            num_wordless_terms > 0,
        )

    def stored(self) -> Self:
        """Return a materialized copy of the index for reuse across batches of posts."""
        return replace(self, entries=materialize(self.entries))

    def match(self, posts: DataFrame) -> DataFrame:
        """Return one row per search and post in its subreddit that mentions its term, ignoring case.

        The output has the search columns, spelled as in the catalog, and the remaining post columns. A small
        index is broadcast to avoid shuffling the posts. Otherwise the token join shuffles post IDs without text,
        and ``posts`` is read a second time for the candidates' text, so ``post_id`` must be unique.
        """
        normalized = posts.withColumns(
            {"_forum": lower("subreddit"), "_text": lower(compose_text())}
        ).drop("subreddit")
        token = explode(_tokenize("_text", self.has_wordless_terms)).alias("_token")
        if self.fits_broadcast:
            candidates = normalized.select("*", token).join(
                broadcast(self.entries), ["_forum", "_token"]
            )
        else:
            token_matches = normalized.select("post_id", "_forum", token).join(
                self.entries.hint("merge"), ["_forum", "_token"]
            )
            candidates = token_matches.join(normalized.drop("_forum"), "post_id")
        is_single_word = (col("_term") == col("_token")) & _has_word(col("_term"))
        post_columns = [name for name in posts.columns if name not in SEARCH_COLUMNS]
        return candidates.filter(
            is_single_word | mentions_term("_text", "_term")
        ).select(*SEARCH_COLUMNS, *post_columns)


def match_posts(posts: DataFrame, plan: DataFrame) -> DataFrame:
    """Match posts against every search in the plan; see :meth:`SearchIndex.match`."""
    index = SearchIndex.build(plan)
    return index.match(posts if index.fits_broadcast else materialize(posts))


def mark_first_hits(matches: DataFrame) -> DataFrame:
    """Add a ``first_hit`` flag marking the first matching search, in plan order, for each coin and post."""
    window = Window.partitionBy("coin", "post_id").orderBy("sub_rank", "term_rank")
    return matches.withColumn("first_hit", row_number().over(window) == 1)


def first_hits(matches: DataFrame) -> DataFrame:
    """Deduplicate matches by coin and post, keeping the first matching search in plan order."""
    return first_row_per_key(
        matches, ["coin", "post_id"], [asc("sub_rank"), asc("term_rank")]
    )


def collect_feed_posts(
    posts: DataFrame, plan: DataFrame, run_time: datetime, limit: int | None = 100
) -> DataFrame:
    """Return each search's newest ``limit`` feed posts in the lookback window, deduplicated by coin and post."""
    matches = match_posts(posts.filter(is_recent(run_time)), plan)
    return first_hits(
        limit_posts_per_search(matches, ["coin", "sub_rank", "term_rank"], limit)
    ).drop("position")
