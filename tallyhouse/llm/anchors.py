"""Minimizer-based prefiltering of candidates for duplicate window detection.

Each window selects a minimizer as its anchor (`hashing.select_minimizers`), and identical windows
select identical anchors. A window whose anchor is unique in the corpus therefore can't be a duplicate,
and its text never has to be shuffled. Hash collisions only add a few false positive candidates.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, xxhash64

from tallyhouse.llm.batches import flatten_lists
from tallyhouse.llm.documents import DOC_KEY
from tallyhouse.llm.hashing import Anchors
from tallyhouse.operators.joins import skewed_join
from tallyhouse.storage.scratch import Workspace


def slot() -> Column:
    """Hash the document key into a compact join key. Collisions are harmless: the documents just share anchors."""
    return xxhash64(*DOC_KEY).alias("slot")


def find_repeated_anchors(workspace: Workspace, anchors: DataFrame) -> DataFrame:
    """Given (`slot`, `anchor`) rows, collect each slot's `anchors` that occur more than once in the corpus."""
    repeated_anchors = workspace.store(
        anchors.groupBy("anchor").count().where(col("count") > 1).select("anchor")
    )
    matched_df = skewed_join(anchors, repeated_anchors, "anchor", "left_semi")
    anchors_by_slot = workspace.store(
        matched_df.groupBy("slot").agg(collect_set("anchor").alias("anchors"))
    )
    workspace.release(repeated_anchors)
    return anchors_by_slot


def filter_anchors(anchors: Anchors, repeated_hashes: pa.ListArray) -> Anchors:
    """Keep the anchors whose hash appears in any list of `repeated_hashes`."""
    return anchors.where(np.isin(anchors.hashes, flatten_lists(repeated_hashes)[1]))
