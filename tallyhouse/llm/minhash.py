"""MinHash LSH banding, and clustering of verified collisions without all-pairs comparison within buckets."""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    isnotnull,
    least,
    md5,
    posexplode,
    sort_array,
    struct,
    when,
)

from tallyhouse.llm.hashing import mix64, random_values
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import fan_out_join, flag_matches, skewed_join
from tallyhouse.storage.scratch import Workspace

# Floating-point tolerance, so that a similarity exactly at the threshold is not lost to rounding.
_EPSILON = 1e-9
_PAIRING_BLOCK_SIZE = 100


@dataclass(frozen=True)
class Banding:
    """LSH banding parameters. Two sets collide if all `rows` MinHash values match in any of the `bands`."""

    bands: int
    rows: int

    @classmethod
    def tuned(cls, threshold: float, recall: float, max_hashes: int = 128) -> "Banding":
        """Return the most selective banding whose collision probability at `threshold` is at least `recall`."""
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if (banding := cls(bands, rows)).collision_probability(
                    threshold
                ) >= recall:
                    return banding
        raise ValueError(
            f"{max_hashes} hashes can't reach a recall of {recall} at a similarity of {threshold}"
        )

    def collision_probability(self, similarity: float) -> float:
        return 1 - math.pow(1 - similarity**self.rows, self.bands)

    def buckets(self, elements: np.ndarray, set_starts: np.ndarray) -> np.ndarray:
        """Compute one bucket per set and band. `elements` holds the concatenated, non-empty sets of 64-bit hashes."""
        multipliers = (random_values(self.bands * self.rows, seed=1) >> 32).astype(
            np.uint32
        ) | 1
        values = (elements >> 32).astype(np.uint32) | 1
        signatures = np.array(
            [
                np.minimum.reduceat(values * multiplier, set_starts)
                for multiplier in multipliers
            ]
        )
        buckets = random_values(self.bands, seed=2)[:, None]
        for row in signatures.reshape(self.rows, self.bands, len(set_starts)):
            buckets = mix64(buckets + row)
        return buckets.T.view(np.int64)


def cluster_similar_nodes(
    workspace: Workspace, members: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Cluster colliding nodes whose exact Jaccard similarity is at least `threshold`. Returns `node` and `root`.

    `members` has one row per `node` and `bucket`, with the bucket's `size`, for buckets with multiple nodes.
    `sets` has each node's distinct `elements`. Every similar pair in a bucket ends up in the same cluster.

    Members are first compared only with their bucket's hub, the node with the most collisions, which
    connects a cluster of near-duplicates in linear time. Only buckets whose members are not all assigned
    to the same hub are searched for additional edges.
    """
    weights = members.groupBy("node").agg(F.sum("size").alias("weight"))
    # Force a sort-merge join: nodes repeat in every band, so the files can look broadcastable when the rows are not.
    hinted_members = members.hint("merge")
    hubs = (
        hinted_members.join(weights, "node")
        .groupBy("bucket")
        .agg(F.max(struct("weight", "node")).alias("hub"))
    )
    hub_edges = skewed_join(hinted_members, hubs, "bucket").select(
        "node", col("hub.node").alias("other"), "hub.weight"
    )
    hub_edges = workspace.store(
        _verify_pairs(hub_edges.where(col("node") != col("other")), sets, threshold)
    )

    groups = hub_edges.groupBy("node").agg(
        F.max(struct("weight", "other")).other.alias("group")
    )
    grouped = members.where(col("size") > 2).join(groups, "node", "left")
    grouped = workspace.store(
        grouped.select("bucket", "node", coalesce("group", "node").alias("group"))
    )
    multi_group_buckets = (
        grouped.groupBy("bucket")
        .agg((F.min("group") != F.max("group")).alias("divided"))
        .where("divided")
    )
    unresolved_nodes = workspace.store(
        skewed_join(grouped, multi_group_buckets, "bucket")
        .select("node", "group")
        .distinct()
    )

    profiles = workspace.store(
        _build_node_profiles(
            workspace, _with_neighbours(unresolved_nodes, hub_edges).join(sets, "node")
        )
    )
    representatives = profiles.groupBy("kind").agg(
        F.min(struct("node", "group", "size", "shared")).alias("first")
    )
    representatives = workspace.store(representatives.select("kind", "first.*"))
    edges = workspace.store(
        _verify_pairs(
            _cross_group_candidate_pairs(workspace, representatives, threshold),
            sets,
            threshold,
        )
    )
    edges = edges.unionByName(hub_edges.drop("weight"))
    edges = edges.unionByName(
        _link_equivalent_nodes(profiles, representatives, edges, threshold)
    )
    return connected_components(edges, "node", "other")


def _verify_pairs(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Return the distinct pairs whose `node` and `other` have a Jaccard similarity of at least `threshold`."""
    other_sets = sets.select(
        col("node").alias("other"), col("elements").alias("others")
    )
    pairs_with_sets = skewed_join(
        skewed_join(pairs.distinct(), sets, "node"), other_sets, "other"
    )
    overlap = F.size(array_intersect("elements", "others"))
    is_similar = overlap >= _min_overlap(
        F.size("elements"), F.size("others"), threshold
    )
    return pairs_with_sets.where(is_similar).select(*pairs.columns)


def _min_overlap(size: Column, other_size: Column, threshold: float) -> Column:
    """Return the minimum intersection size for sets of these sizes to reach the Jaccard `threshold`."""
    return (size + other_size) * (threshold / (1 + threshold)) - _EPSILON


def _with_neighbours(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return `nodes` plus their direct neighbours. Neighbours not already in `nodes` have a null `group`."""
    symmetric_edges = edges.select("node", "other").union(edges.select("other", "node"))
    neighbours = (
        skewed_join(symmetric_edges, nodes, "node")
        .select(col("other").alias("node"))
        .distinct()
    )
    return nodes.join(neighbours, "node", "full")


def _build_node_profiles(workspace: Workspace, nodes: DataFrame) -> DataFrame:
    """Compute each node's set `size`, elements `shared` with other nodes (rarest first), and equivalence class `kind`.

    Nodes in a class differ only in elements that are unique within `nodes`, so they are equally similar to any
    third node in `nodes`. An edge can be reused across a class only if its other endpoint is also in `nodes`.
    Nodes with a null `group` are included only for that reason: their elements are counted, but they get no profile.
    """
    elements = workspace.store(
        nodes.select("node", "group", explode("elements").alias("element"))
    )
    frequencies = elements.groupBy("element").count().where(col("count") > 1)
    shared_elements = sort_array(
        collect_list(when(isnotnull("count"), struct("count", "element")))
    ).element
    return (
        skewed_join(elements.where(isnotnull("group")), frequencies, "element", "left")
        .groupBy("node", "group")
        .agg(count("*").alias("size"), shared_elements.alias("shared"))
        .where(F.size("shared") > 0)
        .withColumn(
            "kind", md5(concat_ws(" ", "size", col("shared").cast("array<string>")))
        )
    )


def _link_equivalent_nodes(
    profiles: DataFrame, representatives: DataFrame, edges: DataFrame, threshold: float
) -> DataFrame:
    """Link nodes to their class representative if they are similar to it or share its edges to other nodes."""
    flagged = flag_matches(
        representatives,
        edges.select(explode(array("node", "other")).alias("node")),
        ["node"],
        "linked",
    )
    is_similar_within_class = F.size("shared") >= _min_overlap(
        col("size"), col("size"), threshold
    )
    link_targets = flagged.where(col("linked") | is_similar_within_class).select(
        "kind", col("node").alias("other")
    )
    return skewed_join(profiles, link_targets, "kind").select("node", "other")


def _cross_group_candidate_pairs(
    workspace: Workspace, profiles: DataFrame, threshold: float
) -> DataFrame:
    """Generate all candidate pairs across different groups using prefix filtering (Xiao et al., 2008).

    With elements sorted rarest first, similar sets must share an element early enough in both that the
    remaining count (`left`) can still reach the threshold. The elements that distinguish a text from its
    near-duplicates are rare, so they fill the prefix and copies that differ too much are never paired.
    """
    size, suffix_length = col("size"), col("left")
    prefixes = (
        profiles.select("*", posexplode("shared").alias("place", "element"))
        .select(
            "node",
            "group",
            "size",
            "element",
            (F.size("shared") - col("place")).alias("left"),
        )
        .where(suffix_length >= size * threshold - _EPSILON)
    )
    group_stats = prefixes.groupBy("element", "group").agg(
        count("*").alias("n"), F.min("size").alias("smallest")
    )
    element_stats = group_stats.groupBy("element").agg(
        F.max(struct("n", "group")).group.alias("largest_group"),
        F.min("smallest").alias("smallest"),
    )
    candidates = skewed_join(prefixes, element_stats, "element")
    candidates = workspace.store(
        candidates.where(
            suffix_length >= _min_overlap(size, col("smallest"), threshold)
        )
    )
    # Exclude each element's largest group from one side of the join so it is never paired with itself.
    left_side = candidates.where(col("group") != col("largest_group"))
    column_mapping = {
        "node": "other",
        "group": "other_group",
        "size": "other_size",
        "left": "other_left",
    }
    right_side = candidates.select("element", *column_mapping).withColumnsRenamed(
        column_mapping
    )
    is_canonical_order = (col("group") < col("other_group")) | (
        col("other_group") == col("largest_group")
    )
    can_reach_threshold = least("left", "other_left") >= _min_overlap(
        size, col("other_size"), threshold
    )
    pairs = fan_out_join(
        left_side, right_side, "element", "node", "other", _PAIRING_BLOCK_SIZE
    )
    return pairs.where(is_canonical_order & can_reach_threshold).select("node", "other")
