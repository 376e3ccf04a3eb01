"""Mix data sources to target weights using systematic sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    floor,
    get,
    least,
    lit,
    monotonically_increasing_id,
    nanvl,
    regexp_count,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from moodtape.llm.rows import replicate_rows, row_key, with_prefix_sum
from moodtape.llm.texts import WORD_PATTERN, sanitize_text
from moodtape.operators.joins import broadcast_if_small
from moodtape.sources.workspace import materialize


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign each distinct ``source`` a ``weight`` from ``cycle``, round-robin in code point order with nulls last."""
    sources = materialize(docs.select("source").distinct())
    indexed_sources = with_prefix_sum(
        sources, "number", lit(1), [asc_nulls_last("source")]
    )
    weights = array(*(lit(float(weight)) for weight in cycle))
    return indexed_sources.select(
        "source", get(weights, (col("number") % len(cycle)).cast("int")).alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times to sample each row, given a ``weight`` for each ``source``.

    The word budget, ``share`` of the total word count, is split across sources by weight. Each target is capped at
    ``max_repeats`` times its source's size, and the excess is redistributed to the other sources. Within a source,
    documents are sorted by size and each has an expected ``target / source_size`` copies. A seeded offset is added to
    the cumulative sum of expected copies, and a document is sampled once for each integer that the sum crosses. A
    source therefore deviates from its target by at most the size of its longest document.

    Returns ``doc_id``, ``size`` (in words), ``source_size``, ``target``, ``taken`` (sampled words), ``copies``,
    ``source`` and ``row_key``. Null or empty text has size 0, and a null source is its own group. Sources with no words
    or no positive weight are not sampled; multiple weights for a source are summed. Rows with a null or duplicate id
    are treated as separate documents, with ties broken by id and text. Other columns are ignored, and empty input
    returns an empty result.
    """
    size = regexp_count(sanitize_text(), lit(WORD_PATTERN)).cast("long").alias("size")
    sizes = docs.select(
        "doc_id",
        "source",
        size,
        row_key("source"),
        monotonically_increasing_id().alias("tie"),
    )
    sizes = materialize(sizes)
    targets = broadcast_if_small(
        _compute_source_targets(sizes, weights, share, max_repeats)
    )
    sort_keys = [col(name) for name in ("size", "doc_id", "row_key", "tie")]
    ranked = with_prefix_sum(sizes, "earlier", lit(1), sort_keys, within=["source"])

    # Expected copies are constant within a source, so the cumulative sum is a product with no accumulated rounding error.
    offset = shiftrightunsigned(xxhash64("source", lit(seed)), 11) / 2.0**53
    fraction = col("expected") % 1
    extra_copies = floor(offset + fraction * (col("earlier") + 1)) - floor(
        offset + fraction * col("earlier")
    )
    plan = ranked.join(targets, col("source").eqNullSafe(col("target_source")))
    plan = plan.withColumn("copies", floor("expected") + least(extra_copies, lit(1)))
    sampled_words = (col("copies") * col("size")).alias("taken")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "copies",
        "source",
        "row_key",
    )


def mix_documents(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Apply a plan from :func:`plan_mix` to ``docs``, emitting each row once per copy with all of its columns."""
    return replicate_rows(docs, row_key("source"), plan)


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, share: float, max_repeats: int
) -> DataFrame:
    cleaned = weights.select(
        "source", nanvl(col("weight").cast("double"), lit(0.0)).alias("weight")
    )
    combined = sizes.select("source", "size").unionByName(
        cleaned.filter("weight > 0"), allowMissingColumns=True
    )
    totals = combined.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.sum("weight").alias("weight")
    )
    sources = materialize(
        totals.filter("source_size IS NOT NULL").fillna(0.0, ["weight"])
    )
    cap = col("source_size").cast("double") * max_repeats
    target = least(col("weight") * _solve_words_per_weight(sources, cap, share), cap)
    expected_copies = coalesce(try_divide(target, col("source_size")), lit(0.0))
    return sources.select(
        col("source").alias("target_source"),
        "source_size",
        target.alias("target"),
        expected_copies.alias("expected"),
    )


def _solve_words_per_weight(sources: DataFrame, cap: Column, share: float) -> float:
    """Find the words per unit of weight by water-filling, redistributing the excess from capped sources to the rest."""
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = col("weight") * words_per_weight > cap
        remaining_budget = F.sum("source_size") * share - F.sum(
            when(is_capped, cap).otherwise(0.0)
        )
        n_capped, next_words_per_weight = sources.agg(
            count_if(is_capped),
            try_divide(remaining_budget, F.sum(when(~is_capped, col("weight")))),
        ).first()
        if n_capped <= prev_n_capped or next_words_per_weight is None:
            return words_per_weight
        words_per_weight = next_words_per_weight
        prev_n_capped = n_capped
