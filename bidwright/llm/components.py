"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is a min aggregation per node and a join, so no task ever holds a whole component or
adjacency list, and the number of steps is logarithmic in the component size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from bidwright.operators.skew import skew_aware_join
from bidwright.sources.scratch import stage


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest node in its component.

    Roots themselves have no row. Edges are undirected and may repeat; self-loops are ignored.
    """
    pairs = edge_list.toDF("a", "b").filter("a != b")
    edges = pairs.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    edges = stage(edges.distinct())
    while not _is_star_forest(edges):
        edges = stage(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbors to the minimum of its neighborhood."""
    min_df = edges.groupBy("node").agg(F.min("root")).toDF("root", "least")
    return skew_aware_join(edges, min_df, ["root"]).select(
        "node", coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbors to the smallest of them."""
    min_df = edges.groupBy("node").agg(F.min("root").alias("least"))
    new_source = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return (
        skew_aware_join(edges, min_df, ["node"])
        .select(new_source, "least")
        .toDF("node", "root")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has degree one."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("points", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), count("*").alias("n")
    )
    return degrees.filter("points = 1 AND n > 1").count() == 0
