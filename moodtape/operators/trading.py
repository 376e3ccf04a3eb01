"""Simulate the equity curve of a trading strategy that follows forum sentiment."""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    first,
    greatest,
    lag,
    lit,
    log,
    max_by,
    min_by,
    signum,
    when,
)

from moodtape.functions.numbers import relative_change
from moodtape.functions.times import period_index
from moodtape.operators.series import SeriesStep, apply_series_steps
from moodtape.sources.workspace import materialize


def sentiment_trading_equity(
    history_df: DataFrame, fee: float = 0.001, stretch: timedelta = timedelta(days=256)
) -> DataFrame:
    """Compute the ``equity`` from trading on hourly sentiment, starting at 1, for each row with a positive close.

    ``exposure`` is the sign of the sentiment for hours with mentions, entered at the hour's close, and ``fee`` is
    charged per unit of change in exposure. Equity stays at zero after a total loss. ``peak_equity`` is the running
    maximum, at least 1, and ``hold_equity`` is the buy-and-hold benchmark.

    Returns are compounded within time blocks of length ``stretch``, and only the block totals are combined per coin.
    The block length does not affect results.
    """

    def add_log_return(df: DataFrame, window_spec: WindowSpec) -> DataFrame:
        prev_exposure = lag("exposure", 1, 0).over(window_spec)
        position_return = when(
            prev_exposure != 0,
            prev_exposure * relative_change(lag("close").over(window_spec), "close"),
        ).otherwise(0.0)
        growth_factor = greatest(1 + position_return, lit(0.0)) * (
            1 - fee * F.abs(col("exposure") - prev_exposure)
        )
        return df.withColumn("growth", coalesce(log(growth_factor), lit(-math.inf)))

    exposure = coalesce(
        when(col("mentions") >= 1, signum("average_sentiment")).cast("int"), lit(0)
    )
    positions_df = history_df.filter(col("close") > 0).select(
        "coin", "hour", "close", exposure.alias("exposure")
    )
    returns_df = apply_series_steps(
        positions_df, SeriesStep(add_log_return, before=1)
    ).withColumn("stretch", period_index("hour", stretch))
    block_window = Window.partitionBy("coin", "stretch").orderBy("hour")
    returns_df = materialize(
        returns_df.withColumn("grown", F.sum("growth").over(block_window)).withColumn(
            "best", F.max("grown").over(block_window)
        )
    )

    coin_window = Window.partitionBy("coin").orderBy("stretch")

    def aggregate_prior_blocks(agg: Column) -> Column:
        return coalesce(
            agg.over(coin_window.rowsBetween(Window.unboundedPreceding, -1)), lit(0.0)
        )

    block_totals_df = (
        returns_df.groupBy("coin", "stretch")
        .agg(
            max_by("grown", "hour").alias("total"),
            F.max("best").alias("top"),
            min_by("close", "hour").alias("opening"),
        )
        .withColumns(
            {
                "carried": aggregate_prior_blocks(F.sum("total")),
                "first_close": first("opening").over(coin_window),
            }
        )
        .withColumn(
            "earlier_best", aggregate_prior_blocks(F.max(col("carried") + col("top")))
        )
    )
    return returns_df.join(block_totals_df, ["coin", "stretch"]).select(
        "coin",
        "hour",
        "exposure",
        exp(col("carried") + col("grown")).alias("equity"),
        exp(
            greatest(col("carried") + col("best"), col("earlier_best"), lit(0.0))
        ).alias("peak_equity"),
        (col("close") / col("first_close")).alias("hold_equity"),
    )
