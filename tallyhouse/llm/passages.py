"""Detection of long passages copied verbatim into the middle of other paragraphs.

These passages have no delimiters, so every sliding window of words is a candidate. A window's
signature is a single minimizer (its anchor), and windows that share an anchor are compared by hash.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, explode, inline, struct

from tallyhouse.llm import batches
from tallyhouse.llm.anchors import filter_anchors, find_repeated_anchors, slot
from tallyhouse.llm.columns import apply_text_udf
from tallyhouse.llm.documents import DOC_KEY
from tallyhouse.llm.hashing import (
    NON_SPACE,
    Anchors,
    TokenizedWords,
    ngram_hashes,
    select_minimizers,
)
from tallyhouse.operators.joins import skewed_join
from tallyhouse.storage.scratch import Workspace

ANCHORS_SCHEMA = "array<struct<anchor: long, first: long, end: long>>"
_WINDOWS_SCHEMA = "array<struct<anchor: long, hash: long, first: long>>"


@dataclass(frozen=True)
class PassageMatcher:
    """Finds duplicate passages of at least `length` words."""

    length: int

    def anchors(self, words: TokenizedWords) -> pa.ListArray:
        """Return the anchors of each text, with the word range covered by each anchor's windows."""
        minimizers = self._anchors(words)
        starts = minimizers.firsts - words.offsets[minimizers.owners]
        anchors = batches.make_struct_array(
            anchor=minimizers.hashes,
            first=starts,
            end=starts + minimizers.windows + self.length - 1,
        )
        return batches.group_into_lists(
            minimizers.owners, len(words.offsets) - 1, anchors
        )

    def repeats(
        self,
        workspace: Workspace,
        texts: DataFrame,
        anchors: DataFrame,
        gone: DataFrame,
    ) -> DataFrame:
        """Return the windows that also occur earlier, as `DOC_KEY`, `first` and `end` word indices, and `source` id.

        `anchors` holds the anchors for each document key, and `gone` the spans already marked for removal.
        Windows fully covered by those spans are excluded, so the retained occurrence is never one being removed.
        """
        hashes = arrow_udf(
            _remaining_anchor_hashes, "array<long>"
        ).asNondeterministic()("anchors", "gone")
        remaining_anchors = skewed_join(anchors, gone, DOC_KEY, "left").select(
            slot(), hashes.alias("hashes")
        )
        repeated_anchors = find_repeated_anchors(
            workspace,
            remaining_anchors.select("slot", explode("hashes").alias("anchor")),
        )

        candidates = skewed_join(
            anchors.select(*DOC_KEY, slot()).distinct().join(repeated_anchors, "slot"),
            gone,
            DOC_KEY,
            "left",
        )
        hashed_windows = apply_text_udf(
            self._windows, _WINDOWS_SCHEMA, col("text"), "anchors", "gone"
        ).alias("windows")
        windows = workspace.store(
            skewed_join(texts, candidates, DOC_KEY)
            .select(*DOC_KEY, hashed_windows)
            .select(*DOC_KEY, inline("windows"))
        )

        location = struct(*DOC_KEY, "first")
        earliest = windows.groupBy("hash", "anchor").agg(
            F.min(location).alias("earliest"), count("*").alias("copies")
        )
        repeated_windows = skewed_join(
            windows,
            workspace.store(earliest.where(col("copies") > 1)),
            ["hash", "anchor"],
        )
        end = (col("first") + self.length).alias("end")
        return repeated_windows.where(location > col("earliest")).select(
            *DOC_KEY, "first", end, col("earliest.id").alias("source")
        )

    def _anchors(self, words: TokenizedWords) -> Anchors:
        return select_minimizers(
            words.hashes, words.offsets, self.length // 3 + 1, self.length
        )

    def _windows(
        self, texts: pa.Array, repeated_anchors: pa.Array, gone: pa.Array
    ) -> pa.Array:
        words = TokenizedWords(texts, NON_SPACE)
        matched = filter_anchors(self._anchors(words), repeated_anchors)
        window_starts = batches.expand_ranges(matched.firsts, matched.windows)
        anchors = np.repeat(matched.hashes, matched.windows)

        doc_indices, span_starts, span_ends = batches.flatten_lists(
            gone, "first", "end"
        )
        is_removed = batches.spans_to_mask(
            words.offsets[doc_indices] + span_starts,
            words.offsets[doc_indices] + span_ends,
            len(words.hashes),
        )
        remaining_prefix_sum = batches.sizes_to_offsets(~is_removed)
        has_remaining_words = (
            remaining_prefix_sum[window_starts + self.length]
            > remaining_prefix_sum[window_starts]
        )

        window_starts, doc_indices = (
            window_starts[has_remaining_words],
            words.owners[window_starts[has_remaining_words]],
        )
        hashes = ngram_hashes(words.hashes, self.length)[window_starts].view(np.int64)
        windows = batches.make_struct_array(
            anchor=anchors[has_remaining_words],
            hash=hashes,
            first=window_starts - words.offsets[doc_indices],
        )
        return batches.group_into_lists(doc_indices, len(texts), windows)


def _remaining_anchor_hashes(anchors: pa.Array, gone: pa.Array) -> pa.Array:
    """Return the hashes of anchors not contained in one of their document's sorted, disjoint removed spans (`gone`)."""
    doc_indices, hashes, starts, ends = batches.flatten_lists(
        anchors, "anchor", "first", "end"
    )
    span_doc_indices, span_starts, span_ends = batches.flatten_lists(
        gone, "first", "end"
    )
    n_spans_started = np.searchsorted(
        (span_doc_indices << 32) + span_starts,
        (doc_indices << 32) + starts,
        side="right",
    )
    has_remaining_words = (doc_indices << 32) + ends > np.append(
        0, (span_doc_indices << 32) + span_ends
    )[n_spans_started]
    return batches.group_into_lists(
        doc_indices[has_remaining_words], len(anchors), hashes[has_remaining_words]
    )
