"""Connected components of a graph represented as an edge list.

Implements the alternating large-star/small-star algorithm from Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). Each step is an aggregation and a join, and neither increases the edge count. The
number of iterations is logarithmic rather than linear in the path length.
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

from linecycle.operators.joins import lookup
from linecycle.sources.folders import delete_materialized, materialize


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by its smallest node. These root nodes get no row."""
    edges = df.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        previous = edges
        edges = materialize(_small_star(_large_star(edges)))
        delete_materialized(previous)
    return edges.toDF("node", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's smallest neighbour, if it has a smaller one."""
    joined = lookup(
        edges, _smallest_neighbours(edges).withColumnRenamed("high", "low"), "low"
    )
    return joined.select("high", coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    is_smallest = col("low") == col("smallest")
    return (
        lookup(edges, _smallest_neighbours(edges), "high")
        .select(
            when(is_smallest, col("high")).otherwise(col("low")).alias("high"),
            col("smallest").alias("low"),
        )
        .distinct()
    )


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = endpoints.groupBy("node").agg(
        ((F.max("is_high") == 1) & (count("*") > 1)).alias("unsettled")
    )
    return nodes.filter("unsettled").isEmpty()
