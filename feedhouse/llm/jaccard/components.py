"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014).

The edge count never grows, the number of steps is logarithmic in the component size, and a node's
neighbours are only combined in partial aggregates and in joins that Spark can split under skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.operators.joins import skew_aware_join
from feedhouse.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to its `root`, the smallest node in its component.

    The roots themselves are omitted from the output.
    """
    node_columns = edges.columns
    oriented_edges = edges.select(
        F.greatest(*node_columns).alias("high"), F.least(*node_columns).alias("low")
    ).filter("high > low")
    while True:
        oriented_edges = materialize(oriented_edges.distinct(), "components")
        if _is_star_forest(oriented_edges):
            return oriented_edges.toDF("node", "root")
        oriented_edges = _small_star(_large_star(oriented_edges))


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.max("is_high").alias("is_high")
    )
    return degrees.filter("is_high AND degree > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(F.col("high").alias("node")).agg(
        F.min("low").alias("lowest")
    )
    return skew_aware_join(edges, min_neighbours, {"low": "node"}, "left").selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy(F.col("high").alias("node")).agg(
        F.min("low").alias("lowest")
    )
    joined = skew_aware_join(edges, min_neighbours, {"high": "node"})
    return joined.selectExpr("if(low = lowest, high, low) AS high", "lowest AS low")
