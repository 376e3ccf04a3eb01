"""Salting helpers for joining group aggregates back to their rows without skew.

Each row gets a salt, each group's aggregate row is replicated once per salt the group uses, and the two are
joined on key and salt. A hot key is split across up to 1024 salts, while a single-row group is not replicated.
Adaptive query execution cannot handle this skew: it does not split a join that reuses an aggregate's shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, explode_outer, lit, pmod, xxhash64

from moodtape.functions.columns import ColumnOrName, as_column

SALT_COLUMN = "_salt"
_SALTS_COLUMN = "_salts"
_NUM_SALT_BUCKETS = 1024


def compute_salt(*columns: ColumnOrName) -> Column:
    """Compute a salt by hashing ``columns``, so it is deterministic across task retries."""
    return pmod(xxhash64(*map(as_column, columns)), lit(_NUM_SALT_BUCKETS)).cast(
        "short"
    )


def collect_salts() -> Column:
    """Return an aggregate that collects a group's distinct salts for :func:`explode_salts`."""
    return collect_set(SALT_COLUMN).alias(_SALTS_COLUMN)


def explode_salts(aggregated: DataFrame) -> DataFrame:
    """Replicate each aggregate row once per salt in its group."""
    return aggregated.withColumn(SALT_COLUMN, explode_outer(_SALTS_COLUMN)).drop(
        _SALTS_COLUMN
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], spread_by: str, *aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row using a salted join, equivalent to a window over non-null ``keys``."""
    salted = df.withColumn(SALT_COLUMN, compute_salt(spread_by))
    aggregated = salted.groupBy(*keys).agg(*aggregates, collect_salts())
    return salted.join(explode_salts(aggregated), [*keys, SALT_COLUMN]).drop(
        SALT_COLUMN
    )
