"""Connected components by alternating large-star and small-star (Kiveris et al., 2014)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.frames import MIN_HOT_KEY_ROWS
from tillflow.operators.skew import find_hot_keys_from_counts, join_salted
from tillflow.sources.scratch import Steps


def connected_components(raw_edges: DataFrame, steps: Steps) -> DataFrame:
    """Label each `node` in an edge list (`one`, `other`) with its smallest reachable node as `component`.

    The smallest node of each component is omitted. Duplicate edges, either edge direction and self-loops are
    allowed. Adjacency lists are never collected: the minimum neighbour is computed by partial aggregation,
    and salted joins handle skew from high-degree nodes.
    """
    oriented = raw_edges.select(
        F.greatest("one", "other").alias("high"), F.least("one", "other").alias("low")
    )
    edges = steps.keep(oriented.filter("high > low").distinct())
    while True:
        node_stats = steps.keep(_compute_neighbourhood_stats(edges))
        if not node_stats.filter("smaller > 0 AND degree > 1").count():
            return edges.select(
                F.col("high").alias("node"), F.col("low").alias("component")
            )
        hot_keys = find_hot_keys_from_counts(
            node_stats, ["node"], "degree", MIN_HOT_KEY_ROWS
        )
        edges = steps.keep(
            _small_star(steps.keep(_large_star(edges, node_stats, hot_keys)), hot_keys)
        )


def _compute_neighbourhood_stats(edges: DataFrame) -> DataFrame:
    """Compute each node's degree, count of smaller neighbours, and neighbourhood minimum (including itself)."""
    endpoints = edges.select(F.explode(F.array("high", "low")).alias("node"), "low")
    return endpoints.groupBy("node").agg(
        F.count("*").alias("degree"),
        F.count_if(F.col("low") < F.col("node")).alias("smaller"),
        F.min("low").alias("least"),
    )


def _large_star(
    edges: DataFrame, node_stats: DataFrame, hot_keys: Sequence[int]
) -> DataFrame:
    """Connect each node's larger neighbours to its neighbourhood minimum."""
    min_neighbours = node_stats.filter("smaller > 0").select(
        F.col("node").alias("low"), "least"
    )
    joined = join_salted(
        edges, min_neighbours, ["low"], hot_keys, "left", spread_by=["high"]
    )
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame, hot_keys: Sequence[int]) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    joined = join_salted(edges, min_neighbours, ["high"], hot_keys, spread_by=["low"])
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(new_high.alias("high"), F.col("least").alias("low")).distinct()
