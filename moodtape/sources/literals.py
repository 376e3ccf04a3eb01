"""DataFrames built from literals in the query plan rather than read from storage."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from moodtape.functions.columns import explode_cases


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    return (
        spark.range(1)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in schema))
        .limit(0)
    )


def literal_dataframe(
    spark: SparkSession, rows: Sequence[Mapping[str, object]], schema: StructType
) -> DataFrame:
    """Build a small DataFrame from driver-side values, such as model weights, without needing a Python worker."""
    typed_rows = (
        {field.name: lit(row[field.name]).cast(field.dataType) for field in schema}
        for row in rows
    )
    return (
        spark.range(1, numPartitions=1).select(explode_cases(typed_rows))
        if rows
        else empty_dataframe(spark, schema)
    )
