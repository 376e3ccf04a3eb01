"""Intermediate tables materialized in the cluster's shared storage, so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from moodtape.sources import files
from moodtape.sources.outputs import save_table

OUTPUT_DIR_CONFIG_KEY = "spark.moodtape.output.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder set by ``spark.checkpoint.dir``. Only local sessions fall back to a temporary folder."""
    spark_context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark_context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    spark_context.setCheckpointDir(tempfile.mkdtemp(prefix="moodtape-"))
    return spark_context.getCheckpointDir()


def make_scratch_folder(spark: SparkSession) -> str:
    """Create an empty scratch folder under the shared folder. It is deleted on application exit."""
    return files.make_temporary_folder(spark, get_shared_folder(spark), "moodtape")


def get_output_folder(spark: SparkSession) -> str:
    """Return the folder where built-in queries save their models, exports and quarantine tables.

    This is ``spark.moodtape.output.dir`` if set, or else a scratch folder that is deleted on application exit.
    """
    return spark.conf.get(OUTPUT_DIR_CONFIG_KEY, None) or make_scratch_folder(spark)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute and store ``rows`` once, for reuse across several branches or iterations.

    Uses a Parquet table rather than a checkpoint so that readers still get column pruning and size statistics.
    """
    return save_table(rows, f"{make_scratch_folder(rows.sparkSession)}/rows")


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but clean up when the context exits so micro-batches do not accumulate files."""
    spark = rows.sparkSession
    with files.temporary_folder(spark, get_shared_folder(spark), "moodtape") as folder:
        yield save_table(rows, f"{folder}/rows")
