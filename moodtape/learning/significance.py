"""Permutation test for the statistical significance of each coin's backtest correlation."""

import math
import random
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    lit,
    pmod,
    row_number,
    sequence,
    stddev_pop,
    when,
    xxhash64,
    zip_with,
)

from moodtape.functions.columns import array_literal, explode_cases
from moodtape.operators.backtest import baseline_samples, backtest_aggregates
from moodtape.sources.workspace import materialize

_SCORE, _RETURN = _SIDES = ("sample_score", "sample_return")
# A permuted correlation within this tolerance of the observed one counts as a tie, and so as equally extreme.
_TIE_TOLERANCE = 1e-9
_CELLS_PER_BATCH = 2_000_000


def predictiveness_significance(
    history: DataFrame,
    permutations: int = 2000,
    block_size: int = 20_000,
    num_rounds: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Return each coin's ``correlation``, ``sample_size`` and two-sided permutation test ``p_value``.

    Each draw is a uniform permutation of all the coin's returns, but no task holds more than ``block_size`` samples.
    The draws are split into ``num_rounds`` rounds. Each round reassigns the returns to blocks independently of the
    scores, then permutes them within each block. The standard error is about 0.011 at the default number of
    permutations. Seeds are derived from the data, so results are reproducible.
    """
    baseline = materialize(baseline_samples(history).select("coin", "hour", *_SIDES))
    means = [avg(name).alias(f"{name}_mean") for name in _SIDES]
    stddevs = [stddev_pop(name).alias(f"{name}_deviation") for name in _SIDES]
    coin_stats = materialize(
        baseline.groupBy("coin").agg(*backtest_aggregates(), *means, *stddevs)
    )

    unpivoted = explode_cases(
        {"side": name, "value": _standardised(name)} for name in _SIDES
    )
    samples = baseline.dropna().join(
        coin_stats.filter(col("correlation").isNotNull()), "coin"
    )
    values = samples.select(
        "coin",
        "hour",
        "sample_size",
        ceil(col("sample_size") / block_size).alias("blocks"),
        unpivoted,
    )
    block_sums = (
        _replicate_into_blocks(
            _assign_random_index(values, seed), permutations, num_rounds, seed
        )
        .groupBy("coin", "deal", "block_seed")
        .applyInArrow(
            _compute_permuted_products, "coin string, deal int, products array<double>"
        )
    )

    total = aggregate(
        collect_list("products"), array().cast("array<double>"), _add_elementwise
    )
    draws = block_sums.groupBy("coin", "deal").agg(total.alias("products"))
    threshold = (F.abs("correlation") - _TIE_TOLERANCE) * col("sample_size")
    extreme_count = F.sum(
        array_size(F.filter("products", lambda product: F.abs(product) >= threshold))
    )
    # The observed order is itself one of the permutations, so the estimate is never zero.
    p_value = (extreme_count + 1) / (F.sum(array_size("products")) + 1)
    return (
        coin_stats.join(draws, "coin", "left")
        .groupBy("coin", "correlation", "sample_size")
        .agg(p_value.alias("p_value"))
    )


def _standardised(name: str) -> Column:
    return (col(name) - col(f"{name}_mean")) / col(f"{name}_deviation")


def _add_elementwise(left: Column, right: Column) -> Column:
    return zip_with(left, right, lambda x, y: coalesce(x, lit(0.0)) + y)


def _assign_random_index(values: DataFrame, seed: int) -> DataFrame:
    """Index each coin's scores and returns from 0 in independent random orders, using block-sized window partitions."""
    side_keys = ["coin", "side"]
    bucket_keys = ["coin", "side", "part"]
    row_hash = xxhash64(*side_keys, "hour", lit(seed))
    bucketed = values.withColumn("part", pmod(row_hash, col("blocks")))
    offset = F.sum("count").over(Window.partitionBy(*side_keys).orderBy("part")) - col(
        "count"
    )
    bucket_offsets = (
        bucketed.groupBy(*bucket_keys)
        .count()
        .select(*bucket_keys, offset.alias("before"))
    )
    local_index = (
        row_number().over(Window.partitionBy(*bucket_keys).orderBy(row_hash, "hour"))
        - 1
    )
    return bucketed.join(bucket_offsets, bucket_keys).withColumn(
        "number", col("before") + local_index
    )


def _replicate_into_blocks(
    indexed: DataFrame, permutations: int, num_rounds: int, seed: int
) -> DataFrame:
    """Replicate each value per round (``deal``) with its block's seed. A large prime stride reindexes bijectively."""
    rng = random.Random(seed)
    primes = array_literal(
        [_next_prime(rng.randrange(2**31, 2**32)) for _ in range(num_rounds)],
        "array<long>",
    )
    # With a single block, every round has the same block assignment, so one round can cover all the draws.
    effective_rounds = when(col("blocks") > 1, num_rounds).otherwise(1)
    stride = when(col("side") == _RETURN, get(primes, "deal")).otherwise(1)
    block = (col("number") + 1) * stride % col("sample_size") % col("blocks")
    return indexed.withColumn(
        "deal", explode(sequence(lit(0), effective_rounds - 1))
    ).select(
        *("coin", "deal", "side", "number", "value"),
        xxhash64("coin", "deal", block, lit(seed)).alias("block_seed"),
        ceil(permutations / effective_rounds).alias("draws"),
    )


def _next_prime(start: int) -> int:
    return next(
        number
        for number in count(start)
        if (number % np.arange(2, math.isqrt(number) + 1)).all()
    )


def _compute_permuted_products(block: pa.Table) -> pa.Table:
    returns, scores = (
        block.sort_by([("side", "ascending"), ("number", "ascending")])["value"]
        .to_numpy()
        .reshape(2, -1)
    )
    rng = np.random.default_rng(abs(block["block_seed"][0].as_py()))
    num_draws = block["draws"][0].as_py()
    batch_size = max(_CELLS_PER_BATCH // len(returns), 1)
    products = [
        (
            rng.permuted(
                np.tile(returns, (min(batch_size, num_draws - offset), 1)), axis=1
            )
            * scores
        ).sum(axis=1)
        for offset in range(0, num_draws, batch_size)
    ]
    return (
        block.select(["coin", "deal"])
        .slice(0, 1)
        .append_column("products", pa.array([np.concatenate(products)]))
    )
