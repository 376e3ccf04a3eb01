"""Detect clusters of posts about the same coin whose timing suggests coordination."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    asc,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    flatten,
    floor,
    get,
    lag,
    lead,
    size,
    sort_array,
    timestamp_micros,
    unix_micros,
    when,
)

from moodtape.functions.columns import explode_cases
from moodtape.functions.times import to_micros, period_start
from moodtape.operators.ranking import top_n_per_key
from moodtape.operators.salting import with_group_aggregates
from moodtape.operators.series import SeriesStep, apply_series_steps

BIN_MINUTES = 10
MIN_POSTS = 3

_BINS_PER_BLOCK = 4096


def with_time_bin(posts_df: DataFrame, window_minutes: int = BIN_MINUTES) -> DataFrame:
    """Add ``bin_start``, the start of each post's epoch-aligned tumbling window, dropping null ``created_at``."""
    if window_minutes < 1:
        raise ValueError(f"window_minutes must be at least 1, not {window_minutes}")
    timestamped_df = posts_df.filter(col("created_at").isNotNull())
    return timestamped_df.withColumn(
        "bin_start", period_start("created_at", timedelta(minutes=window_minutes))
    )


def coordinated_timing(
    posts_df: DataFrame, window_minutes: int = BIN_MINUTES, min_posts: int = MIN_POSTS
) -> DataFrame:
    """Return the bins with at least ``min_posts`` distinct posts about a coin, with post IDs in ascending order.

    A bin's IDs are collected into one array, so they must fit in a single row. If a bin can hold millions of
    posts, use :func:`coordinated_posts`, which returns the same clusters as one row per post.
    """
    return (
        with_time_bin(posts_df, window_minutes)
        .groupBy("coin", "bin_start")
        .agg(sort_array(collect_set("post_id")).alias("post_ids"))
        .select(
            "coin",
            "bin_start",
            size("post_ids").cast("long").alias("post_count"),
            "post_ids",
        )
        .filter(col("post_count") >= min_posts)
    )


def coordinated_posts(
    posts_df: DataFrame, window_minutes: int = BIN_MINUTES, min_posts: int = MIN_POSTS
) -> DataFrame:
    """Return one row per post in a :func:`coordinated_timing` cluster, without loading a whole bin into one task."""
    binned_df = with_time_bin(posts_df, window_minutes).select(
        "coin", "bin_start", "post_id", "created_at"
    )
    counted_df = with_group_aggregates(
        binned_df, ["coin", "bin_start"], "post_id", count("*").alias("post_count")
    )
    return counted_df.filter(col("post_count") >= min_posts)


def sliding_timing_clusters(
    posts_df: DataFrame, window_minutes: int = BIN_MINUTES, min_posts: int = MIN_POSTS
) -> DataFrame:
    """Find clusters of closely timed posts using a sliding window, including those that cross bin boundaries.

    A post is dense if it is one of ``min_posts`` posts about its coin that span less than the window. Dense
    posts are sessionized into clusters, with a gap of at least one window starting a new cluster. To avoid
    sorting all of a coin's posts, each bin is reduced to a small summary and the resulting spans are merged.
    """
    if min_posts < 2:
        raise ValueError(f"min_posts must be at least 2, not {min_posts}")
    window_micros = to_micros(timedelta(minutes=window_minutes))
    times_df = with_time_bin(posts_df, window_minutes).select(
        "coin", "bin_start", unix_micros("created_at").alias("time")
    )
    spans_df = _find_dense_spans(
        _summarize_bins(times_df, min_posts - 1), window_micros, min_posts
    )

    block_micros = window_micros * _BINS_PER_BLOCK
    block_spans_df = _merge_spans(
        spans_df.withColumn("block", floor(col("first") / block_micros)),
        ["coin", "block"],
        window_micros,
    )
    block_start = col("block") * block_micros
    near_boundary = (col("first") - window_micros <= block_start) | (
        col("last") + window_micros >= block_start + block_micros
    )
    boundary_spans_df = _merge_spans(
        block_spans_df.filter(near_boundary), ["coin"], window_micros
    )
    clusters_df = (
        block_spans_df.filter(~near_boundary)
        .drop("block")
        .unionByName(boundary_spans_df)
    )
    return clusters_df.select(
        "coin",
        timestamp_micros("first").alias("first_at"),
        timestamp_micros("last").alias("last_at"),
        "post_count",
    )


def _summarize_bins(times_df: DataFrame, n: int) -> DataFrame:
    """Return each bin's post count and its ``n`` earliest and ``n`` latest timestamps, in ascending order."""
    sort_cases = explode_cases(
        [{"early": True, "order": col("time")}, {"early": False, "order": -col("time")}]
    )
    top_n_df = top_n_per_key(
        times_df.select("*", sort_cases),
        ["coin", "bin_start", "early"],
        [asc("order")],
        n,
    )
    edge_times_df = top_n_df.groupBy("coin", "bin_start").agg(
        sort_array(collect_list(when(col("early"), col("time")))).alias("earliest"),
        sort_array(collect_list(when(~col("early"), col("time")))).alias("latest"),
    )
    return (
        times_df.groupBy("coin", "bin_start")
        .agg(count("*").alias("posts"))
        .join(edge_times_df, ["coin", "bin_start"])
    )


def _find_dense_spans(
    bin_summaries_df: DataFrame, window_micros: int, min_posts: int
) -> DataFrame:
    """Return the ``first`` and ``last`` timestamp and ``post_count`` of the dense posts in each bin that has any.

    In a bin with at least ``min_posts`` posts, every post is dense. A smaller bin's summary holds all of its
    timestamps, and only the nearest posts of the adjacent bins can form a dense group with them.
    """

    def add_neighbours(df: DataFrame, window_spec: WindowSpec) -> DataFrame:
        time_arrays = array(
            lag("latest").over(window_spec),
            "earliest",
            lead("earliest").over(window_spec),
        )
        return df.withColumn("nearby", flatten(array_compact(time_arrays)))

    def is_dense(time: Column) -> Column:
        def starts_dense_group(start: Column, index: Column) -> Column:
            end = get("nearby", index + (min_posts - 1))
            return (end - start < window_micros) & time.between(start, end)

        return size(F.filter("nearby", starts_dense_group)) > 0

    has_min_posts = col("posts") >= min_posts
    dense_times = when(has_min_posts, concat("earliest", "latest")).otherwise(
        F.filter("earliest", is_dense)
    )
    return (
        apply_series_steps(
            bin_summaries_df,
            SeriesStep(add_neighbours, before=1, after=1),
            time="bin_start",
        )
        .withColumn("crowded", dense_times)
        .select(
            "coin",
            array_min("crowded").alias("first"),
            array_max("crowded").alias("last"),
            when(has_min_posts, col("posts"))
            .otherwise(size("crowded"))
            .alias("post_count"),
        )
        .filter(col("post_count") > 0)
    )


def _merge_spans(
    spans_df: DataFrame, keys: Sequence[str], window_micros: int
) -> DataFrame:
    """Merge each key's disjoint spans that are less than ``window_micros`` apart."""
    window_spec = Window.partitionBy(*keys).orderBy("first")
    cluster_id = count_if("after_pause").over(
        window_spec.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        spans_df.withColumn(
            "after_pause", col("first") - lag("last").over(window_spec) >= window_micros
        )
        .withColumn("cluster", cluster_id)
        .groupBy(*keys, "cluster")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("post_count").alias("post_count"),
        )
        .drop("cluster")
    )
