"""Backfill the hourly price and sentiment table from all landed data, without the per-run limits."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from moodtape.models.classifiers import Classifier
from moodtape.operators.candles import hourly_bars, rejected_responses
from moodtape.operators.hourly import hourly_sentiment, market_sentiment
from moodtape.operators.posts import POST_COLUMNS, coin_posts
from moodtape.operators.scoring import classification_failed, score_sentiment
from moodtape.sources.keyed_table import KeyedTable
from moodtape.sources.outputs import RowCounter

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class BackfillResult:
    """The tables written by the backfill and the number of posts that failed classification."""

    hours: DataFrame
    posts: DataFrame
    rejected_responses: DataFrame
    failed_classifications: int


def run_backfill(
    catalog: DataFrame,
    candle_responses: DataFrame,
    search_hits: DataFrame,
    classifier: Classifier,
    output_dir: str,
) -> BackfillResult:
    """Write all scored posts, the hourly table and the rejected responses as keyed tables under ``output_dir``.

    A rerun overwrites each table atomically, so readers never see duplicates or partial writes.
    """

    def overwrite_table(name: str, df: DataFrame, *keys: str) -> DataFrame:
        table = KeyedTable(df.sparkSession, f"{output_dir}/{name}", df.schema, keys)
        table.replace(df)
        return table.read()

    scored = score_sentiment(
        coin_posts(search_hits).select(*POST_COLUMNS), classifier
    ).drop("text")
    counter = RowCounter({"failed": classification_failed()})
    posts = overwrite_table("posts", counter.watch(scored), "coin", "post_id")
    logger.info(
        "classifier failed on %d of %d posts", counter.counts["failed"], counter.total
    )

    rejected = overwrite_table(
        "rejected_responses", rejected_responses(candle_responses), "response_id"
    )
    hourly_df = market_sentiment(
        hourly_bars(candle_responses, catalog), hourly_sentiment(posts)
    )
    return BackfillResult(
        overwrite_table("hours", hourly_df, "coin", "hour"),
        posts,
        rejected,
        counter.counts["failed"],
    )
