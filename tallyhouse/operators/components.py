"""Connected components using the alternating large-star and small-star algorithm of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (2014).

The edge count never grows, and a chain of length n converges in about log2(n) iterations. Neighbours
are only aggregated, never collected into a list, so a high-degree node doesn't overload one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    greatest,
    isnotnull,
    least,
    lit,
    when,
)

from tallyhouse.operators.joins import skewed_join
from tallyhouse.storage.scratch import Workspace


def group_by_shared_values(df: DataFrame, member: str, shared: str) -> DataFrame:
    """Group members that have a `shared` value in common, directly or transitively.

    Returns each `member` with its group's `root`, the smallest member. Roots themselves are omitted.
    """
    # Linking each member to the smallest one with the same value connects them without generating all pairs.
    member_bounds = df.groupBy(shared).agg(
        F.min(member).alias("low"), F.max(member).alias("_largest")
    )
    edges = skewed_join(df, member_bounds.where(col("low") < col("_largest")), shared)
    return connected_components(edges, member, "low").withColumnRenamed("node", member)


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each `node` with its component's `root`, the smallest node. Roots themselves are omitted.

    Nodes may be of any orderable type. Edges are undirected and may contain duplicates.
    """
    oriented_edges = df.select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    with Workspace(df.sparkSession) as workspace:
        edges = workspace.store(
            oriented_edges.where(col("high") > col("low"))
            .distinct()
            .withColumn("moved", lit(True))
        )
        while not edges.where("moved").isEmpty():
            edges = workspace.store(_small_star(_large_star(edges)), replacing=edges)
        return workspace.keep(edges).select(
            col("high").alias("node"), col("low").alias("root")
        )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's `low` endpoint with that node's smallest lower neighbour, if it has one."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("lowest"))
        .withColumnRenamed("high", "low")
    )
    return skewed_join(edges, min_neighbours, "low", "left").select(
        "high",
        coalesce("lowest", "low").alias("low"),
        isnotnull("lowest").alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    is_rewired = col("low") != col("lowest")
    high = when(is_rewired, col("low")).otherwise(col("high"))
    return (
        skewed_join(edges, min_neighbours, "high")
        .select(
            high.alias("high"),
            col("lowest").alias("low"),
            (col("moved") | is_rewired).alias("moved"),
        )
        .groupBy("high", "low")
        .agg(bool_or("moved").alias("moved"))
    )
