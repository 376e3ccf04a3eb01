"""Campaign detection: group posts that share a URL or title within a time window, across coins and forums."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    floor,
    lag,
    lower,
    trim,
)

from moodtape.functions.columns import explode_cases
from moodtape.functions.times import to_micros, micros_between, period_index
from moodtape.operators.components import connected_components
from moodtape.operators.salting import (
    SALT_COLUMN,
    explode_salts,
    compute_salt,
    collect_salts,
    with_group_aggregates,
)
from moodtape.sources.workspace import materialize

_BINS_PER_BLOCK = 4096


def campaign_groups(
    posts: DataFrame, window_minutes: int = 10, min_posts: int = 3
) -> DataFrame:
    """Return one row per post in a campaign of at least ``min_posts``, with the group's id, size and start time.

    Two posts are linked if they were created at most ``window_minutes`` apart and have the same URL or title,
    ignoring the title's case and surrounding spaces. A group is a connected component of these links, and its
    id is its smallest ``post_id``. ``posts`` must have one row per post.
    """
    if min_posts < 2:
        raise ValueError(f"min_posts must be at least 2, not {min_posts}")
    normalized = materialize(
        posts.filter(col("created_at").isNotNull()).select(
            "post_id", "created_at", "external_url", lower(trim("title")).alias("title")
        )
    )
    components = connected_components(
        _links(normalized, timedelta(minutes=window_minutes))
    )
    members = components.toDF("post_id", "group_id").join(
        normalized.select("post_id", "created_at"), "post_id"
    )
    aggregates = [
        count("*").alias("group_size"),
        F.min("created_at").alias("started_at"),
    ]
    return (
        with_group_aggregates(members, ["group_id"], "post_id", *aggregates)
        .filter(col("group_size") >= min_posts)
        .select("post_id", "group_id", "group_size", "started_at")
    )


def _links(posts: DataFrame, window: timedelta) -> DataFrame:
    """Build a sparse edge list with the same connected components as the full set of pairwise links.

    Posts that share a value within one window-sized time bin are all linked, as are two such bins whose
    closest posts are linked. Each post gets an edge to the ``anchor`` post of its run of linked bins.
    """
    values = explode_cases(
        {"field": name, "value": col(name)} for name in ("external_url", "title")
    )
    post_values = posts.select(
        "post_id",
        "created_at",
        period_index("created_at", window).alias("bin"),
        compute_salt("post_id").alias(SALT_COLUMN),
        values,
    ).filter(col("value") != "")
    bin_keys = ["field", "value", "bin"]
    bins = post_values.groupBy(*bin_keys).agg(
        count("*").alias("posts"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
        F.min("post_id").alias("smallest_id"),
        collect_salts(),
    )
    return post_values.join(
        explode_salts(_assign_run_anchors(bins, window)), [*bin_keys, SALT_COLUMN]
    ).select("post_id", "anchor")


def _assign_run_anchors(bins: DataFrame, window: timedelta) -> DataFrame:
    """Sessionize bins into runs and keep those of two or more posts, with the run's smallest id as ``anchor``.

    Runs are computed per time block. A boundary bin belongs to both blocks, so its posts get an edge to
    both anchors, which connects a run that crosses the boundary.
    """
    blocks = array_distinct(
        array(*(floor((col("bin") + offset) / _BINS_PER_BLOCK) for offset in (0, 1)))
    )
    block_window = Window.partitionBy("field", "value", "block").orderBy("bin")
    run_window = Window.partitionBy("field", "value", "block", "run")
    return (
        bins.withColumn("block", explode(blocks))
        .withColumn(
            "after_pause",
            micros_between(lag("last_at").over(block_window), "first_at")
            > to_micros(window),
        )
        .withColumn(
            "run",
            count_if("after_pause").over(
                block_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .withColumns(
            {
                "anchor": F.min("smallest_id").over(run_window),
                "run_posts": F.sum("posts").over(run_window),
            }
        )
        .filter(col("run_posts") > 1)
    )
