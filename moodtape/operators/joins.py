"""Choose a join strategy based on the estimated size of the smaller side."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length

MAX_BROADCAST_BYTES = 32 * 1024 * 1024
_FIELD_OVERHEAD_BYTES = 16


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Hint a broadcast join if the estimated size of ``df`` is at most ``max_bytes``, else a sort-merge join.

    The estimate assumes scalar columns and triggers a scan, so ``df`` should be materialized.
    The hint does not affect the join result.
    """
    byte_lengths = [
        coalesce(octet_length(name), lit(0))
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    ]
    size_bytes = (
        df.agg(
            F.sum(sum(byte_lengths, lit(_FIELD_OVERHEAD_BYTES * len(df.columns))))
        ).first()[0]
        or 0
    )
    return df.hint("broadcast" if size_bytes <= max_bytes else "merge")
