"""Reader for a feed stored as a folder of JSON Lines files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id, struct

from moodtape.operators.joins import broadcast_if_small
from moodtape.sources.workspace import materialize


def read_feed_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read every line under ``folder`` into the ``feed_lines`` schema.

    Lines are read as raw text so that rejected ones can be quarantined unchanged. ``received_at`` is the file's
    modification time. ``line_id`` is sequential by file path and then line position, regardless of how Spark splits
    the files, so the later edit of a post takes precedence when ``received_at`` is tied. Only the per-split line
    counts need a global sort.
    """
    file_split = struct("_metadata.file_path", "_metadata.file_block_start").alias(
        "split"
    )
    lines_df = materialize(
        spark.read.option("recursiveFileLookup", True)
        .text(folder)
        .select(
            file_split,
            monotonically_increasing_id().alias("serial"),
            col("_metadata.file_modification_time").alias("received_at"),
            col("value").alias("payload"),
        )
    )
    split_stats_df = lines_df.groupBy("split").agg(
        count("*").alias("lines"), F.max("serial").alias("last")
    )
    offsets_df = split_stats_df.select(
        "split",
        (F.sum("lines").over(Window.orderBy("split")) - col("last")).alias("shift"),
    )
    joined_df = lines_df.select("*", "split.*").join(
        broadcast_if_small(materialize(offsets_df.select("split.*", "shift"))),
        ["file_path", "file_block_start"],
    )
    return joined_df.select(
        (col("serial") + col("shift")).alias("line_id"), "received_at", "payload"
    )
