"""Helpers that reduce inference cost: per-worker model caching, text deduplication and checkpointed batches."""

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import lru_cache
from uuid import UUID, uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, first, lit, pmod, sha2, unhex, xxhash64

from moodtape.operators.salting import (
    SALT_COLUMN,
    explode_salts,
    compute_salt,
    collect_salts,
)
from moodtape.sources.keyed_table import KeyedTable
from moodtape.sources.workspace import materialized

_WAVES_PER_COMPACTION = 64


@dataclass(frozen=True)
class WorkerLocal:
    """A value that is lazily initialized on each Python worker and cached across its tasks."""

    make: Callable[[], Callable] = field(compare=False)
    identity: UUID = field(default_factory=uuid4)

    def get(self) -> Callable:
        return _get_cache_slot(self)


@lru_cache(maxsize=2)
def _get_cache_slot(wanted: WorkerLocal) -> Callable:
    """Return the cached value. The cache fits a run's classifier and judge, and evicts the least recently used."""
    return wanted.make()


def text_digest(text: Column) -> Column:
    """Return the binary SHA-256 digest of a text, for use as a join or deduplication key."""
    return unhex(sha2(text, 256))


def infer_distinct_texts(
    posts: DataFrame, text: Column, infer: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run ``infer`` on the distinct texts (``_text`` and ``_digest``) and join the columns it adds back to ``posts``.

    Multi-coin posts, reposts and removed posts produce duplicate texts. Each text is inferred once, so duplicates
    also get the same result. A stream cannot be joined to its own aggregate, so it is not deduplicated.
    """
    if posts.isStreaming:
        return infer(posts.withColumn("_text", text)).drop("_text")
    keyed = posts.withColumns(
        {"_digest": text_digest(text), SALT_COLUMN: compute_salt("post_id")}
    )
    texts = (
        keyed.filter(text.isNotNull())
        .groupBy("_digest")
        .agg(first(text).alias("_text"), collect_salts())
    )
    results = explode_salts(infer(texts).drop("_text"))
    return keyed.join(results, ["_digest", SALT_COLUMN], "left").drop(
        "_digest", SALT_COLUMN
    )


def infer_in_batches(
    pending: DataFrame,
    infer: Callable[[DataFrame], DataFrame],
    results: KeyedTable,
    batch_size: int,
) -> None:
    """Run ``infer`` on ``pending`` in batches of about ``batch_size`` rows, upserting each batch into ``results``.

    A task failure or an interrupted job therefore wastes at most one batch of model calls.
    """
    with materialized(pending) as staged:
        n_batches = -(-staged.count() // batch_size)
        bucketed = staged.withColumn(
            "_wave", pmod(xxhash64(*results.keys), lit(max(n_batches, 1)))
        )
        # Sort by batch so that Parquet statistics let each batch skip the other batches' rows.
        with materialized(
            bucketed.hint("rebalance", "_wave").sortWithinPartitions("_wave")
        ) as batches:
            for batch_id in range(n_batches):
                results.upsert(infer(batches.filter(col("_wave") == batch_id)))
                results.compact_changed(_WAVES_PER_COMPACTION)
