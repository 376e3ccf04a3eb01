"""Per-coin time series metrics: a rolling backtest and an exponentially weighted sentiment index."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    covar_pop,
    desc,
    floor,
    greatest,
    lag,
    least,
    lit,
    row_number,
    sqrt,
    struct,
    transform,
    try_divide,
    var_pop,
    when,
)

from moodtape.functions.numbers import clamp
from moodtape.functions.statistics import is_hit
from moodtape.functions.times import (
    to_micros,
    micros_between,
    period_index,
    period_start,
)
from moodtape.operators.backtest import NEXT_RETURN_STEP, has_min_mentions, with_samples
from moodtape.operators.series import BLOCK_COLUMN, SeriesStep, apply_series_steps

# Weights within a block span this many half-lives, which is well within the range of a double.
_HALF_LIVES_PER_BLOCK = 200


def rolling_predictiveness(history: DataFrame, window_size: int = 168) -> DataFrame:
    """Compute backtest metrics for each hour over the preceding ``window_size`` rows, without look-ahead.

    Spark recomputes a sliding frame for every row. To avoid that, the series is split into chunks of
    ``window_size`` rows, so each frame is the tail of one chunk plus the head of the next. Both are
    running aggregates, so the cost per row is independent of the window size.
    """
    if window_size < 1:
        raise ValueError(f"window must be at least 1, not {window_size}")

    def add_moments(df: DataFrame, series_window: WindowSpec) -> DataFrame:
        chunk_window = Window.partitionBy("coin", BLOCK_COLUMN, "chunk")
        return (
            with_samples(
                NEXT_RETURN_STEP.apply(df, series_window),
                "average_sentiment",
                has_min_mentions(),
            )
            .withColumn(
                "chunk", floor((row_number().over(series_window) - 1) / window_size)
            )
            .withColumn(
                "head",
                _window_moments(
                    chunk_window.orderBy("hour").rowsBetween(
                        Window.unboundedPreceding, -1
                    )
                ),
            )
            .withColumn(
                "tail",
                _window_moments(
                    chunk_window.orderBy(desc("hour")).rowsBetween(
                        Window.unboundedPreceding, 0
                    )
                ),
            )
            .withColumn("tail", lag("tail", window_size).over(series_window))
        )

    moments = apply_series_steps(history, SeriesStep(add_moments, before=window_size))
    return moments.select(
        "coin", "hour", *_pooled_backtest_metrics(col("tail"), col("head"))
    )


def _window_moments(frame: WindowSpec) -> Column:
    x = col("sample_score")
    y = col("sample_return")
    moments = {
        "samples": count(x),
        "calls": count(is_hit(x, y)),
        "hits": count_if(is_hit(x, y)),
        "x": avg(x),
        "y": avg(y),
        "xx": var_pop(x),
        "yy": var_pop(y),
        "xy": covar_pop(x, y),
        "min_x": F.min(x),
        "max_x": F.max(x),
        "min_y": F.min(y),
        "max_y": F.max(y),
    }
    return struct(*(moment.over(frame).alias(name) for name, moment in moments.items()))


def _pooled_backtest_metrics(left: Column, right: Column) -> list[Column]:
    """Compute backtest metrics by pooling the moments of two sample sets, following Chan et al. (1979)."""

    def zero_if_null(value: Column) -> Column:
        return coalesce(value, lit(0))

    def total(name: str) -> Column:
        return zero_if_null(left[name]) + zero_if_null(right[name])

    def comoment(a: str, b: str) -> Column:
        within = zero_if_null(left["samples"] * left[a + b]) + zero_if_null(
            right["samples"] * right[a + b]
        )
        between = (
            (left[a] - right[a])
            * (left[b] - right[b])
            * left["samples"]
            * right["samples"]
        )
        return within + zero_if_null(try_divide(between, total("samples")))

    def has_variance(name: str) -> Column:
        return greatest(left[f"max_{name}"], right[f"max_{name}"]) > least(
            left[f"min_{name}"], right[f"min_{name}"]
        )

    correlation = try_divide(
        comoment("x", "y"), sqrt(comoment("x", "x") * comoment("y", "y"))
    )
    return [
        when(has_variance("x") & has_variance("y"), clamp(correlation, 1.0)).alias(
            "correlation"
        ),
        when(total("samples") >= 2, try_divide(total("hits"), total("calls"))).alias(
            "hit_rate"
        ),
        total("samples").alias("sample_size"),
    ]


def smoothed_sentiment(
    history: DataFrame, half_life: timedelta = timedelta(hours=12)
) -> DataFrame:
    """Compute the exponentially decayed mention count (``attention``) and weighted mean sentiment per hour.

    A mention's weight halves every ``half_life``, so the index carries forward through hours without posts.
    This reduces to a running sum when weights are relative to a fixed origin. Each time block has its own
    origin, which prevents overflow and lets blocks run in parallel; only block totals are combined per coin.
    """
    block_length = half_life * _HALF_LIVES_PER_BLOCK
    growth = F.pow(
        lit(2.0),
        micros_between(period_start("hour", block_length), "hour")
        / to_micros(half_life),
    )
    has_sentiment = (col("mentions") > 0) & col("average_sentiment").isNotNull()
    weight = when(has_sentiment, col("mentions") * growth)
    weighted = history.filter(col("coin").isNotNull()).select(
        "coin",
        "hour",
        period_index("hour", block_length).alias("block"),
        weight.alias("weight"),
        (weight * col("average_sentiment")).alias("mass"),
    )
    running_window = (
        Window.partitionBy("coin", "block")
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def running_total(name: str) -> Column:
        carryover = col(f"carried_{name}") * _decay_factor(col("block") - col("origin"))
        return coalesce(F.sum(name).over(running_window), lit(0.0)) + coalesce(
            carryover, lit(0.0)
        )

    # Before a block's first mention, use the undecayed totals so a long gap without mentions cannot underflow.
    mean = when(
        count("weight").over(running_window) > 0,
        running_total("mass") / running_total("weight"),
    ).otherwise(try_divide("carried_mass", "carried_weight"))
    # A left join adds no inferred filter to one side, so both sides reuse the same shuffle of the history.
    return weighted.join(
        _prior_block_totals(weighted), ["coin", "block"], "left"
    ).select(
        "coin",
        "hour",
        (running_total("weight") / growth).alias("attention"),
        mean.alias("smoothed_sentiment"),
    )


def _decay_factor(num_blocks: Column) -> Column:
    return F.pow(lit(0.5), num_blocks * _HALF_LIVES_PER_BLOCK)


def _prior_block_totals(weighted: DataFrame) -> DataFrame:
    """Sum all prior blocks per coin and block, decayed to ``origin`` (the last prior block with mentions)."""
    totals = weighted.groupBy("coin", "block").agg(
        F.sum("weight").alias("weight"), F.sum("mass").alias("mass")
    )
    prior_window = (
        Window.partitionBy("coin")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_blocks = collect_list(
        when(col("weight") > 0, struct("block", "weight", "mass"))
    ).over(prior_window)

    def decayed_sum(name: str) -> Column:
        decayed = transform(
            "earlier",
            lambda prior: prior[name] * _decay_factor(col("origin") - prior["block"]),
        )
        return aggregate(decayed, lit(0.0), lambda acc, x: acc + x).alias(
            f"carried_{name}"
        )

    return (
        totals.withColumn("earlier", prior_blocks)
        .withColumn("origin", array_max("earlier.block"))
        .select("coin", "block", "origin", decayed_sum("weight"), decayed_sum("mass"))
    )
