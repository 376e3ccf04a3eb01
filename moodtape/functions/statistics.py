"""Statistical aggregates.

Aggregates with two inputs require both to be null in the same rows. Masking rows with null instead of filtering
them out keeps groups that have no samples in the result.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    covar_pop,
    get,
    percentile_approx,
    stddev_pop,
    try_divide,
    when,
)

from moodtape.functions.numbers import clamp


def is_non_constant(value: Column) -> Column:
    """Check whether the values vary. Unlike a variance check, this is exact regardless of partitioning."""
    return F.max(value) > F.min(value)


def pearson(left: Column, right: Column) -> Column:
    """Compute the Pearson correlation; null if either input is constant, where the built-in ``corr`` would raise."""
    correlation = try_divide(
        covar_pop(left, right), stddev_pop(left) * stddev_pop(right)
    )
    return when(is_non_constant(left) & is_non_constant(right), clamp(correlation, 1.0))


def is_hit(score: Column, outcome: Column) -> Column:
    """Check whether score and outcome are both positive or both non-positive; null for a zero score (no prediction).

    An unchanged price therefore counts as a hit for a negative score.
    """
    return when(score != 0, (score > 0) == (outcome > 0))


def prediction_metrics(score: Column, outcome: Column) -> list[Column]:
    """Return ``correlation``, ``hit_rate`` and ``sample_size`` aggregates. The first two need at least two samples."""
    return [
        pearson(score, outcome).alias("correlation"),
        when(count(score) >= 2, avg(is_hit(score, outcome).cast("double"))).alias(
            "hit_rate"
        ),
        count(score).alias("sample_size"),
    ]


def percentiles(column_name: str, percents: Sequence[int]) -> list[Column]:
    """Return columns like ``p50`` from one mergeable sketch. Each is an input value, with rank error within 0.01%."""
    quantiles = percentile_approx(
        column_name, [percent / 100 for percent in percents], 10_000
    )
    return [
        get(quantiles, index).alias(f"p{percent:02d}")
        for index, percent in enumerate(percents)
    ]
