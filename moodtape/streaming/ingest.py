"""Streaming ingestion of candle responses and feed lines into the bar and post tables.

Each row carries the ordering columns that determine the latest version of a candle or post. A micro-batch can
therefore upsert without reading the table, and a late-arriving older version never overwrites a newer one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, inline, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from moodtape import schemas
from moodtape.operators.candles import (
    current_candles,
    latest_candle_order,
    rejected_responses,
)
from moodtape.operators.feed import (
    latest_line_order,
    latest_post_versions,
    parse_post_versions,
    rejected_lines,
)
from moodtape.operators.search import SearchIndex, first_hits, search_plan
from moodtape.schemas import INT, LONG, STRING, TIMESTAMP, build_schema
from moodtape.sources.keyed_table import KeyedTable
from moodtape.sources.workspace import materialized
from moodtape.streaming.runner import start_foreach_batch_query

_BAR_SCHEMA = build_schema(
    build_schema(coin=STRING),
    schemas.BAR,
    fetched_at=TIMESTAMP,
    response_id=LONG,
    position=INT,
)
_POST_FIELDS_SCHEMA = build_schema(
    title=STRING, num_comments=LONG, created_at=TIMESTAMP
)
_MATCHED_POST_SCHEMA = build_schema(
    build_schema(post_id=STRING, received_at=TIMESTAMP, line_id=LONG),
    _POST_FIELDS_SCHEMA,
    matches=ArrayType(build_schema(coin=STRING, search_term=STRING)),
)


def get_bar_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the bar table under ``output``, which keeps the latest fetch for each coin and hour."""
    return KeyedTable(
        spark,
        f"{output}/bars",
        _BAR_SCHEMA,
        ["coin", "hour"],
        latest_candle_order(),
        time_key="hour",
    )


class StreamingBars:
    """Maintains the latest bar per coin and hour under ``output``. Invalid responses go to ``rejected``."""

    def __init__(self, spark: SparkSession, output: str):
        self._output = output
        self.bars = get_bar_table(spark, output)
        self.rejected = KeyedTable(
            spark,
            f"{output}/rejected_responses",
            build_schema(schemas.CANDLE_RESPONSES, reason=STRING),
            ["response_id"],
        )

    def start(
        self, responses: DataFrame, catalog: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query that ingests candle responses."""

        def process_batch(batch_df: DataFrame, batch_label: str) -> None:
            self.rejected.upsert(rejected_responses(batch_df), batch_label)
            self.bars.upsert(current_candles(batch_df, catalog), batch_label)

        return start_foreach_batch_query(
            responses, process_batch, [self.rejected, self.bars], self._output, every
        )

    def read(self) -> DataFrame:
        """Return the latest bars with their fetch timestamps."""
        return self.bars.read().drop("response_id", "position")


class StreamingPosts:
    """Maintains the latest version of each coin's posts under ``output``. Invalid lines go to ``rejected``.

    Each post is stored with an array of the coins it matches, possibly none. An edit replaces the whole array, so
    a single upsert inserts new matches, updates existing ones and deletes those that no longer apply.
    """

    def __init__(self, spark: SparkSession, output: str):
        self._output = output
        self.posts = KeyedTable(
            spark,
            f"{output}/posts",
            _MATCHED_POST_SCHEMA,
            ["post_id"],
            latest_line_order(),
        )
        self.rejected = KeyedTable(
            spark, f"{output}/rejected_lines", schemas.FEED_LINES, ["line_id"]
        )

    def start(
        self, lines: DataFrame, catalog: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query that ingests feed lines."""
        index = SearchIndex.build(search_plan(catalog)).stored()

        def process_batch(batch_df: DataFrame, batch_label: str) -> None:
            self.rejected.upsert(rejected_lines(batch_df), batch_label)
            with materialized(
                latest_post_versions(parse_post_versions(batch_df))
            ) as posts:
                hits_by_post = first_hits(index.match(posts)).groupBy("post_id")
                matches = hits_by_post.agg(
                    collect_list(struct("coin", "search_term")).alias("matches")
                )
                self.posts.upsert(posts.join(matches, "post_id", "left"), batch_label)

        return start_foreach_batch_query(
            lines, process_batch, [self.rejected, self.posts], self._output, every
        )

    def read(self) -> DataFrame:
        """Return one row per coin and post, with the coin's first matching search term."""
        exploded_df = self.posts.read().select("*", inline("matches"))
        return exploded_df.select(
            "coin", "post_id", "search_term", *_POST_FIELDS_SCHEMA.names
        )
