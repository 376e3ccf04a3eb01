"""Row-offset window functions over each coin's time series, without loading a whole series into one task."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import lag, lead, lit

from moodtape.functions.times import HOUR, period_index

# Together with the keys, this column identifies a window partition, for steps that subdivide it further.
BLOCK_COLUMN = "_block"
# Ratio of block size to window reach. At this ratio, under 1% of the rows in a dense series are boundary rows.
_BLOCK_SIZE_MULTIPLIER = 256


@dataclass(frozen=True)
class SeriesStep:
    """A transformation that adds columns using a time-ordered window over each series.

    A row's new values may depend on at most ``before`` preceding and ``after`` following rows.
    """

    apply: Callable[[DataFrame, WindowSpec], DataFrame]
    before: int = 0
    after: int = 0


def apply_series_steps(
    df: DataFrame,
    *steps: SeriesStep,
    keys: Sequence[str] = ("coin",),
    time: str = "hour",
    spacing: timedelta = HOUR
) -> DataFrame:
    """Apply independent ``steps`` as if over one window per key, ordered by a unique, non-null ``time``.

    Each series is partitioned into time blocks that are processed in parallel, which resolves every row whose
    window lies within its own block. The few boundary rows are then repartitioned by key to resolve the rest,
    so row offsets are exact across gaps of any length. All steps share these two shuffles.
    ``spacing`` is the interval between rows of a dense series; it sets the block size and does not affect results.
    """
    max_before = max(step.before for step in steps)
    max_after = max(step.after for step in steps)
    reach = max(max_before + max_after, 1)
    window_spec = Window.partitionBy(*keys, BLOCK_COLUMN).orderBy(time)

    def has_neighbours(preceding: int, following: int) -> Column:
        return (
            lag(time, preceding).over(window_spec).isNotNull()
            & lead(time, following).over(window_spec).isNotNull()
        )

    def apply_steps(block_df: DataFrame) -> DataFrame:
        for step in steps:
            block_df = step.apply(block_df, window_spec)
        return block_df

    marked_df = df.withColumn(
        BLOCK_COLUMN, period_index(time, spacing * _BLOCK_SIZE_MULTIPLIER * reach)
    ).withColumns(
        {
            "_settled": has_neighbours(max_before, max_after),
            "_at_edge": ~has_neighbours(reach, reach),
        }
    )
    interior_df = apply_steps(marked_df).filter("_settled")
    boundary_df = apply_steps(
        marked_df.filter("_at_edge").withColumn(BLOCK_COLUMN, lit(0))
    ).filter("NOT _settled")
    return interior_df.unionByName(boundary_df).drop(
        BLOCK_COLUMN, "_settled", "_at_edge"
    )
