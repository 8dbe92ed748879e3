"""Traversal of parent-child hierarchies of any depth, which may contain cycles or dangling references.

Nodes have a unique `id` and a `parent`. Both operators use pointer jumping: each iteration doubles
the distance a node's pointer covers, so a depth of d takes about log2(d) iterations with one row per
node, and the transitive closure is never built.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
)

from tallyhouse.operators.joins import skewed_join, union_all
from tallyhouse.storage.scratch import Workspace


def find_roots(nodes: DataFrame) -> DataFrame:
    """Return the root (`top`), the root's parent (`top_parent`) and the `depth` for each `id`.

    A root is a node whose parent is null or doesn't exist. All three are null if the path enters a cycle.
    """
    node_ids = nodes.select(col("id").alias("parent"), lit(True).alias("_known"))
    is_root = isnull("_known")
    initial_state = nodes.join(node_ids, "parent", "left").select(
        "id",
        when(is_root, col("id")).otherwise(col("parent")).alias("top"),
        col("parent").alias("top_parent"),
        (~is_root).cast("long").alias("depth"),
        is_root.alias("ended"),
    )
    with Workspace(nodes.sparkSession) as workspace:
        state, prev_resolved_count = workspace.store(initial_state), 0
        while True:
            resolved, unresolved = state.where("ended"), state.where(~col("ended"))
            resolved_count, total_count = state.agg(
                count_if("ended"), count("*")
            ).first()
            # Depths are contiguous, so if an iteration resolves no nodes, all remaining paths lead into cycles.
            if resolved_count in (prev_resolved_count, total_count):
                workspace.keep(state)
                return resolved.drop("ended").unionByName(
                    unresolved.select("id"), allowMissingColumns=True
                )
            prev_resolved_count = resolved_count
            ancestors = state.select(col("id").alias("top"), struct("*").alias("next"))
            depth = (col("depth") + col("next.depth")).alias("depth")
            advanced = unresolved.join(ancestors, "top").select(
                "id", "next.top", "next.top_parent", depth, "next.ended"
            )
            state = workspace.store(resolved.unionByName(advanced), replacing=state)


def compute_subtree_totals(nodes: DataFrame, weights: Sequence[str]) -> DataFrame:
    """Sum each non-null weight column over every node and its descendants, returning one row per `id`.

    Each node is counted once. The total for a node on a cycle covers the whole cycle and all its descendants.
    """
    initial_state = nodes.select(
        "id", col("parent").alias("ahead"), col("id").alias("lowest"), *weights
    )
    with Workspace(nodes.sparkSession) as workspace:
        state, prev_reached_count = (
            workspace.store(_pointer_jump(initial_state, weights)),
            None,
        )
        while True:
            reached_count, lowered_count = (
                state.where("reached").agg(count("*"), count_if("lowered")).first()
            )
            if reached_count == 0 or (
                reached_count == prev_reached_count and lowered_count == 0
            ):
                break
            state, prev_reached_count = (
                workspace.store(_pointer_jump(state, weights), replacing=state),
                reached_count,
            )
        workspace.keep(state)
    if reached_count == 0:
        return state.select("id", *weights)

    # Only nodes on cycles stay reachable at every distance, and `lowest` now identifies each one's cycle.
    cycle_nodes = state.where("reached").select("id", "lowest")
    cycle_totals = (
        nodes.join(state.select("id", "ahead"), "id")
        .join(cycle_nodes.withColumnRenamed("id", "ahead"), "ahead")
        .groupBy("lowest")
        .agg(*(F.sum(weight).alias(weight) for weight in weights))
    )
    parts = [
        state.where(~col("reached")),
        skewed_join(cycle_nodes, cycle_totals, "lowest"),
    ]
    return union_all(part.select("id", *weights) for part in parts)


def _pointer_jump(state: DataFrame, weights: Sequence[str]) -> DataFrame:
    """Run one pointer-jumping iteration, doubling the distance covered from n to 2n.

    `ahead` is the ancestor n levels up, `lowest` is the smallest id on the path to it, and the
    weights are totals over the nodes fewer than n levels down.
    """
    incoming_totals = state.groupBy(col("ahead").alias("id")).agg(
        struct(*(F.sum(weight).alias(weight) for weight in weights)).alias("arriving")
    )
    ancestors = state.select(
        col("id").alias("ahead"), struct("ahead", "lowest").alias("next")
    )
    # A node with a null pointer joins to itself, which is a no-op and avoids skew from null join keys.
    return (
        state.join(incoming_totals, "id", "left")
        .withColumn("ahead", coalesce("ahead", "id"))
        .join(ancestors, "ahead", "left")
        .select(
            "id",
            "next.ahead",
            least("lowest", "next.lowest").alias("lowest"),
            (col("next.lowest") < col("lowest")).alias("lowered"),
            isnotnull("arriving").alias("reached"),
            *(
                (col(weight) + coalesce(col("arriving")[weight], lit(0))).alias(weight)
                for weight in weights
            ),
        )
    )
