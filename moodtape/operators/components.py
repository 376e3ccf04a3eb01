"""Connected components using alternating large-star and small-star operations.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations grows
with the logarithm of a component's size, not with its diameter.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, when

from moodtape.functions.columns import explode_cases
from moodtape.operators.salting import with_group_aggregates
from moodtape.sources.workspace import materialize, materialized


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of a two-column edge table with its ``component``, identified by its smallest node.

    Self-loops are ignored. Each iteration stays materialized until the next one is written, so losing an
    executor costs at most one iteration.
    """
    src, dst = edges.columns
    links = edges.select(greatest(src, dst).alias("high"), least(src, dst).alias("low"))
    members = explode_cases(
        {"node": col(endpoint), "component": col("low")} for endpoint in ("high", "low")
    )
    with ExitStack() as stack:
        links = stack.enter_context(
            materialized(links.filter("high != low").distinct())
        )
        while not _is_star_forest(links):
            with stack.pop_all():
                links = stack.enter_context(
                    materialized(_small_star(_large_star(links)))
                )
        return materialize(links.select(members).distinct())


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    directions = [("high", "low"), ("low", "high")]
    return edges.select(
        explode_cases(
            {"node": col(src), "neighbour": col(dst)} for src, dst in directions
        )
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("degree"), F.min("neighbour").alias("smallest"))
    )
    return degrees.filter("degree > 1 AND smallest < node").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    neighbours = with_group_aggregates(
        _symmetrize_edges(edges),
        ["node"],
        "neighbour",
        F.min("neighbour").alias("smallest"),
    )
    larger_neighbours = neighbours.filter("neighbour > node")
    return larger_neighbours.select(
        col("neighbour").alias("high"), least("node", "smallest").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    neighbours = with_group_aggregates(
        edges, ["high"], "low", F.min("low").alias("smallest")
    )
    member = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return neighbours.select(
        member.alias("high"), col("smallest").alias("low")
    ).distinct()
