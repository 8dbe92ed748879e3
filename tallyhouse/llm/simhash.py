"""Near-duplicate document detection using SimHash fingerprints and multi-index hashing.

Based on Charikar, "Similarity estimation techniques from rounding algorithms" (2002), and Norouzi,
Punjani and Fleet, "Fast search in Hamming space with multi-index hashing" (2012).
"""

from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    lit,
    row_number,
    struct,
    xxhash64,
)

from tallyhouse.llm.columns import apply_text_udf
from tallyhouse.llm.documents import (
    DOC_KEY,
    restore_doc_id,
    select_keyed_texts,
    unpack_rows,
    join_results,
)
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import skewed_join, union_all
from tallyhouse.storage.scratch import Workspace

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
MAX_CELL_SIZE = 64

_HASH_SEED = 42
_SHINGLES_PER_CHUNK = 1 << 15
_CELL_KEY = ["free", "cell"]


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of UTF-8 bytes as a signed long.

    Text is lowercased (A-Z only) and split on ASCII whitespace. A bit is set if it is set in the
    XXH64 hash of more than half of the shingles, including duplicates. A text with fewer than
    `shingle_words` words forms a single shingle, and a text with no words hashes to 0.
    """
    return apply_text_udf(partial(_compute_fingerprints, shingle_words), "long", text)


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    bit_votes = np.zeros((len(texts), 64), np.int64)
    for text_votes, text in zip(bit_votes, texts.to_pylist()):
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(
                *(
                    islice(words, offset, None)
                    for offset in range(min(shingle_words, len(words)))
                )
            ),
        )
        hashes = map(xxhash.xxh64_digest, shingles, repeat(_HASH_SEED))
        while digests := b"".join(islice(hashes, _SHINGLES_PER_CHUNK)):
            bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
            text_votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(
                bits
            )
    return pa.array(np.packbits(bit_votes > 0).view(">i8").astype(np.int64))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_cell_size: int = MAX_CELL_SIZE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint`, `component_id` and `is_first` (first in its group) flag.

    Two documents match if their fingerprints are within Hamming distance `max_distance`. The search
    is exact, so no match is missed. Groups are the connected components of the matches, and
    `component_id` is the smallest id in the group, or null if all its ids are null. Null and blank
    texts have fingerprint 0 and are matched like any other text.
    `max_cell_size` only tunes load balancing and does not affect the result.
    """
    groups = _compute_duplicate_groups(docs, shingle_words, max_distance, max_cell_size)
    return groups.select(
        restore_doc_id(col("id")).alias("doc_id"),
        "fingerprint",
        "component_id",
        "is_first",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row, unchanged, for the first document of each group from `find_near_duplicate_groups`."""
    groups = _compute_duplicate_groups(docs, shingle_words, max_distance, MAX_CELL_SIZE)
    first_docs = (
        groups.where("is_first").groupBy(*DOC_KEY).agg(F.count("*").alias("rows"))
    )
    deduplicated = join_results(docs, first_docs.where(col("rows") == 1)).where(
        isnotnull("rows")
    )
    # Only documents with multiple input rows need a sort to pick one.
    if not (duplicate_keys := first_docs.where(col("rows") > 1)).isEmpty():
        rank = row_number().over(
            Window.partitionBy(*DOC_KEY).orderBy(xxhash64(col("row").cast("string")))
        )
        duplicate_rows = join_results(docs, duplicate_keys).where(isnotnull("rows"))
        deduplicated = deduplicated.unionByName(
            duplicate_rows.withColumn("rows", rank).where(col("rows") == 1)
        )
    return unpack_rows(deduplicated, {})


def _compute_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, max_cell_size: int
) -> DataFrame:
    with Workspace(docs.sparkSession) as workspace:
        fingerprint_col = fingerprint(col("text"), shingle_words).alias("fingerprint")
        fingerprinted = workspace.store(
            select_keyed_texts(docs).select(*DOC_KEY, fingerprint_col)
        )
        # Collapse documents with the same fingerprint into one node, ordered by its smallest document key.
        nodes = workspace.store(
            fingerprinted.groupBy("fingerprint").agg(
                F.min(struct(*DOC_KEY, "fingerprint")).alias("node")
            )
        )
        edges = find_hamming_pairs(
            workspace, nodes.select("fingerprint"), max_distance, max_cell_size
        )
        # There is a node for nearly every document, so these joins must not broadcast either side.
        edges = skewed_join(edges.hint("merge"), nodes, "fingerprint")
        edges = skewed_join(edges.hint("merge"), nodes.toDF("match", "other"), "match")
        roots = connected_components(edges, "node", "other")

        first_docs = nodes.join(roots, "node", "left").select(
            "fingerprint", coalesce("root", "node").alias("first")
        )
        is_first = (col("first.id") == col("id")) & (
            col("first.variant") == col("variant")
        )
        group_columns = {
            "component_id": restore_doc_id(col("first.id")),
            "is_first": is_first,
        }
        return workspace.keep(
            skewed_join(fingerprinted.hint("merge"), first_docs, "fingerprint")
            .withColumns(group_columns)
            .drop("first")
        )


def find_hamming_pairs(
    workspace: Workspace, fingerprints: DataFrame, max_distance: int, max_cell_size: int
) -> DataFrame:
    """Find all (`fingerprint`, `match`) pairs of distinct values within `max_distance` bits, in at least one order.

    Fingerprints are indexed by each half of their bits. A matching pair differs by at most half the
    distance in one of the halves, so each fingerprint probes the cells within that radius and checks
    the full Hamming distance to their entries. Oversized cells are not searched directly: their
    entries and probes are recursively indexed on the halves of the remaining `free` bits, until
    every cell is small enough.
    """
    entries = fingerprints.select(
        col("fingerprint").alias("match"), lit(0).alias("free")
    )
    probes = fingerprints.select(
        "fingerprint", col("fingerprint").alias("probe"), lit(0).alias("free")
    )
    distance = bit_count(col("fingerprint").bitwiseXOR(col("match")))
    pair_dfs = []
    for width in (32, 16, 8, 4, 2, 1):
        entries = _split_free_bits(entries, width).withColumn(
            "cell", _mask_free_bits("match", width)
        )
        probes = _expand_hamming_ball(
            _split_free_bits(probes, width), width, max_distance
        ).withColumn("cell", _mask_free_bits("probe", width))
        skewed_cells = (
            entries.groupBy(*_CELL_KEY)
            .count()
            .where(col("count") > max(max_cell_size, 2))
        )
        skewed_cells = workspace.store(skewed_cells.select(*_CELL_KEY))
        # The planner estimates the probes' size from before the explode, and would broadcast them without the hint.
        candidates = skewed_join(
            probes.hint("merge"),
            skewed_join(entries, skewed_cells, _CELL_KEY, "left_anti"),
            _CELL_KEY,
        )
        pair_dfs.append(
            workspace.store(
                candidates.where(distance.between(1, max_distance)).select(
                    "fingerprint", "match"
                )
            )
        )
        if skewed_cells.isEmpty():
            break
        entries = workspace.store(
            skewed_join(entries, skewed_cells, _CELL_KEY, "left_semi").select(
                "match", "free"
            )
        )
        probes = workspace.store(
            skewed_join(probes, skewed_cells, _CELL_KEY, "left_semi").select(
                "fingerprint", "probe", "free"
            )
        )
    return union_all(pair_dfs).distinct()


def _split_free_bits(df: DataFrame, width: int) -> DataFrame:
    """Explode each row into two, each using one half of the free bits as `segment` and leaving the other `free`.

    Both columns hold the position of the half's lowest bit.
    """
    halves = df.withColumn("half", explode(array(lit(0), lit(width))))
    free, half = col("free"), col("half")
    return halves.withColumns(
        {"segment": free + half, "free": free + width - half}
    ).drop("half")


def _mask_free_bits(column_name: str, width: int) -> Column:
    return expr(f"{column_name} & ~shiftleft({(1 << width) - 1}L, free)")


def _expand_hamming_ball(probes: DataFrame, width: int, max_distance: int) -> DataFrame:
    """Expand each probe with every combination of segment bit flips, up to half its remaining distance budget."""
    flip_counts = range(max_distance // 2 + 1)
    flip_masks = [
        sum(1 << bit for bit in bits)
        for count in flip_counts
        for bits in combinations(range(width), count)
    ]
    used_distance = bit_count(col("fingerprint").bitwiseXOR(col("probe")))
    flipped = expr("probe ^ shiftleft(flips, segment)")
    # Each pair only needs to be found in one direction, so a probe's first flips must decrease its value.
    is_valid_probe = (used_distance + 2 * bit_count("flips") <= max_distance) & (
        (used_distance > 0) | (flipped <= col("probe"))
    )
    flip_masks_col = expr(f"array({', '.join(f'{mask}L' for mask in flip_masks)})")
    expanded = probes.withColumn("flips", explode(flip_masks_col)).where(is_valid_probe)
    return expanded.select("fingerprint", flipped.alias("probe"), "free")
