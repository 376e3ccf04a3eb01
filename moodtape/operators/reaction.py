"""Measure the price change from just before each post to an hour after it."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    get,
    greatest,
    lead,
    least,
    lit,
    sequence,
    struct,
    try_element_at,
    when,
)

from moodtape.functions.numbers import relative_change
from moodtape.functions.times import HOUR, to_micros, micros_between, period_index
from moodtape.operators.series import SeriesStep, apply_series_steps


def post_price_reaction(
    posts: DataFrame, bars: DataFrame, tolerance_hours: int = 24
) -> DataFrame:
    """Add the last close at or before each post, the first at least an hour after it, and the ``reaction``.

    Closes more than ``tolerance_hours`` from the post are ignored. Both as-of lookups share one
    equi-join on coin and hour, which avoids a range join or a per-coin sort of the posts.
    """
    tolerance_micros = to_micros(HOUR) * tolerance_hours

    def closes_within(min_offset: int, max_offset: int) -> Column:
        def in_range(bar: Column) -> Column:
            return micros_between("created_at", bar["close_time"]).between(
                min_offset, max_offset
            )

        return F.filter("_nearby", in_range)["close"]

    return (
        posts.withColumn("_hour", period_index("created_at", HOUR))
        .join(
            _candidate_bars_per_hour(bars, tolerance_hours), ["coin", "_hour"], "left"
        )
        .select(
            *posts.columns,
            try_element_at(closes_within(-tolerance_micros, 0), lit(-1)).alias(
                "price_before"
            ),
            get(closes_within(to_micros(HOUR), tolerance_micros), 0).alias(
                "price_after"
            ),
        )
        .withColumn("reaction", relative_change("price_before", "price_after"))
    )


def _candidate_bars_per_hour(bars: DataFrame, tolerance_hours: int) -> DataFrame:
    """For each hour within tolerance of a coin's bars, return the last two bars up to it and the next two.

    A bar closes within its own hour, so these four contain both prices for any post in that hour. Each bar
    is exploded to the hours from its own until the next bar's; the first bar also covers the preceding hours.
    """

    def add_adjacent_bars(df: DataFrame, window: WindowSpec) -> DataFrame:
        bar = struct("close_time", "close")
        return df.withColumn(
            "_nearby",
            array(*(lead(bar, offset).over(window) for offset in (-1, 0, 1, 2))),
        )

    prev_hour, bar_hour, next_hour = (
        period_index(get("_nearby", index)["close_time"], HOUR) for index in range(3)
    )
    first_hour = when(prev_hour.isNull(), bar_hour - tolerance_hours).otherwise(
        bar_hour
    )
    last_hour = least(bar_hour + tolerance_hours, next_hour - 1)
    # Skip the hours in the middle of a long gap, which are not within tolerance of any bar.
    resume_hour = greatest(last_hour + 1, next_hour - tolerance_hours)
    hours_before_next = when(
        resume_hour < next_hour, sequence(resume_hour, next_hour - 1)
    ).otherwise(array())
    return apply_series_steps(
        bars, SeriesStep(add_adjacent_bars, before=1, after=2)
    ).select(
        "coin",
        explode(concat(sequence(first_hour, last_hour), hours_before_next)).alias(
            "_hour"
        ),
        "_nearby",
    )
