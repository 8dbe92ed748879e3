"""Detect benchmark contamination in training documents using winnowing.

Based on Schleimer, Wilkerson and Aiken, "Winnowing: local algorithms for document fingerprinting"
(2003). Documents and benchmark items both keep the minimum k-gram hash of each window, so a shared
window has the same fingerprint on both sides. The fingerprints are joined, and each match is extended
word by word. Hashes only generate candidates; matches are verified against the actual words.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_position,
    coalesce,
    col,
    collect_set,
    expr,
    inline,
    isnull,
    least,
    lit,
    pmod,
    size,
    sort_array,
    split,
    struct,
    zip_with,
)

from tallyhouse.llm import batches
from tallyhouse.llm.columns import apply_text_udf, merge_sorted_spans, to_utf8_bytes
from tallyhouse.llm.documents import (
    DOC_KEY,
    restore_doc_id,
    select_keyed_texts,
    unpack_rows,
    join_results,
)
from tallyhouse.llm.hashing import (
    ALPHANUMERIC,
    Anchors,
    TokenizedWords,
    select_minimizers,
)
from tallyhouse.operators.joins import skewed_join
from tallyhouse.storage.scratch import Workspace, materialize

WINDOW_WORDS = 13
MIN_PERCENT = 5

# The Bloom filter sets one bit per benchmark fingerprint. Its size is fixed at 8 MB.
_BLOOM_FILTER_BITS = 1 << 26
_FINGERPRINT_FIELDS = "hash: long, gram: string, position: long, before: array<string>, after: array<string>"
_FINGERPRINTS_SCHEMA = (
    f"struct<n_words: long, prints: array<struct<{_FINGERPRINT_FIELDS}>>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    min_percent: int = MIN_PERCENT,
) -> DataFrame:
    """Measure each document's overlap with the benchmark items (`item_id`, `text`).

    Words are runs of ASCII letters (case-insensitive), digits and non-ASCII characters. A word matches
    if it is part of a copy of `window` consecutive words of an item, or of an entire shorter item.
    Each output row has `doc_id`, `n_words`, the matched word count `n_hit`, the matched word `spans`
    (zero-based, end-exclusive), the sorted matching `item_ids`, and `contaminated`, which is true if
    there is a match and at least `min_percent` percent of the words are matched.

    Null and blank texts have no words, in either input. Duplicate items count once. An item with a null
    id still matches but is omitted from `item_ids`. See `documents` for how duplicate ids are handled.
    """
    results = _compute_contamination(docs, benchmark, window, min_percent)
    return results.select(
        restore_doc_id(col("id")).alias("doc_id"), *results.drop(*DOC_KEY).columns
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    min_percent: int = MIN_PERCENT,
) -> DataFrame:
    """Drop the rows that `find_contamination` flags as contaminated and return the rest unchanged."""
    results = _compute_contamination(docs, benchmark, window, min_percent)
    # Materialize the keys so the planner sees how few there are and can avoid shuffling the texts.
    contaminated = materialize(
        results.where("contaminated").select(*DOC_KEY, "contaminated").distinct()
    )
    return unpack_rows(
        join_results(docs, contaminated).where(isnull("contaminated")), {}
    )


def _compute_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int, min_percent: int
) -> DataFrame:
    with Workspace(docs.sparkSession) as workspace:
        winnower = _Winnower(window)
        items = benchmark.select(
            "item_id",
            apply_text_udf(
                winnower.item_prints, _FINGERPRINTS_SCHEMA, to_utf8_bytes()
            ).alias("found"),
        )
        min_match_length = least("found.n_words", lit(window)).alias("needed")
        item_fingerprints = workspace.store(
            items.select("item_id", min_match_length, inline("found.prints"))
            .drop("position")
            .distinct()
        )

        window_lengths = [
            row.needed
            for row in item_fingerprints.select("needed").distinct().collect()
        ]  # At most `window` rows
        scanner = _DocumentScanner(
            window,
            window_lengths,
            docs.sparkSession.sparkContext.broadcast(_sieve(item_fingerprints)),
        )
        scanned = select_keyed_texts(docs).select(
            *DOC_KEY,
            apply_text_udf(scanner.prints, _FINGERPRINTS_SCHEMA, col("text")).alias(
                "found"
            ),
        )
        scanned = workspace.store(scanned.select(*DOC_KEY, "found.*"))

        matches = _extend_matches(
            scanned.select(*DOC_KEY, inline("prints")), item_fingerprints
        )
        matches_by_doc = matches.groupBy(*DOC_KEY).agg(
            merge_sorted_spans(sort_array(collect_set("span")), "start", "end").alias(
                "spans"
            ),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
        n_hit = aggregate(
            "spans",
            lit(0).cast("long"),
            lambda total, span: total + span.end - span.start,
        )
        is_contaminated = (col("n_hit") > 0) & (
            100 * col("n_hit") >= min_percent * col("n_words")
        )
        return workspace.keep(
            skewed_join(scanned, matches_by_doc, DOC_KEY, "left")
            .withColumns(
                {name: coalesce(name, array()) for name in ("spans", "item_ids")}
            )
            .select(*DOC_KEY, "n_words", n_hit.alias("n_hit"), "spans", "item_ids")
            .withColumn("contaminated", is_contaminated)
        )


def _sieve(item_fingerprints: DataFrame) -> np.ndarray:
    """Build a Bloom filter to prune non-matching fingerprints before the join. False positives grow with the benchmark."""
    bits = item_fingerprints.select(pmod("hash", lit(_BLOOM_FILTER_BITS)).alias("bit"))
    bitmap_words = (
        bits.groupBy(expr("bit div 64"))
        .agg(expr("bit_or(shiftleft(1L, int(bit % 64)))"))
        .toArrow()
    )
    bloom_filter = np.zeros(_BLOOM_FILTER_BITS // 64, np.int64)
    bloom_filter[bitmap_words[0].to_numpy()] = bitmap_words[1].to_numpy()
    return bloom_filter


def _extend_matches(
    doc_fingerprints: DataFrame, item_fingerprints: DataFrame
) -> DataFrame:
    """Extend each shared fingerprint to a `span` of matching words, keeping spans of at least `needed` words."""
    renamed_items = item_fingerprints.withColumnsRenamed(
        {"before": "item_before", "after": "item_after"}
    )
    gram_end = col("position") + size(split("gram", " "))
    span = struct(
        (col("position") - _common_prefix_length("before", "item_before")).alias(
            "start"
        ),
        (gram_end + _common_prefix_length("after", "item_after")).alias("end"),
    )
    matches = skewed_join(doc_fingerprints, renamed_items, ["hash", "gram"]).select(
        *DOC_KEY, "item_id", "needed", span.alias("span")
    )
    return matches.where(col("span.end") - col("span.start") >= col("needed"))


def _common_prefix_length(left_col: str, right_col: str) -> Column:
    is_equal = zip_with(left_col, right_col, lambda x, y: x.eqNullSafe(y))
    return array_position(array_append(is_equal, False), False) - 1


@dataclass(frozen=True)
class _Winnower:
    """Selects fingerprints, each with the context words from the windows that selected it."""

    window: int

    def item_prints(self, texts: pa.Array) -> pa.Array:
        words = TokenizedWords(texts, ALPHANUMERIC)
        window_lengths = np.minimum(np.diff(words.offsets), self.window)
        fingerprints = []
        for window_length in set(window_lengths.tolist()) - {0}:
            anchors = self._winnow(words, window_length)
            fingerprints += self._in_context(
                words,
                anchors.where(window_lengths[anchors.owners] == window_length),
                window_length,
            )
        return self._by_text(words, fingerprints)

    def _gram(self, window_length: int) -> int:
        """Return the k-gram size. Items shorter than a window are hashed whole, as their parts may be common phrases."""
        return window_length // 2 + 1 if window_length == self.window else window_length

    def _winnow(self, words: TokenizedWords, window_length: int) -> Anchors:
        return select_minimizers(
            words.hashes, words.offsets, self._gram(window_length), window_length
        )

    def _in_context(
        self, words: TokenizedWords, anchors: Anchors, window_length: int
    ) -> Iterator[tuple]:
        for text_index, position, gram_hash, window_start, n_windows in zip(
            *(values.tolist() for values in anchors)
        ):
            context = words.spell(
                window_start, window_start + n_windows + window_length - 1
            )
            start = position - window_start
            end = position - window_start + self._gram(window_length)
            gram = b" ".join(context[start:end])
            yield text_index, gram_hash, gram, position - words.offsets[
                text_index
            ], context[:start][::-1], context[end:]

    @staticmethod
    def _by_text(words: TokenizedWords, fingerprints: list[tuple]) -> pa.Array:
        text_indices, hashes, grams, positions, before, after = (
            list(zip(*sorted(fingerprints))) or [()] * 6
        )
        # Use views to reinterpret the bytes as strings without UTF-8 validation.
        context_arrays = [
            pa.array(side, pa.list_(pa.binary())).view(pa.list_(pa.string()))
            for side in (before, after)
        ]
        fingerprint_structs = batches.make_struct_array(
            hash=pa.array(hashes, pa.int64()),
            gram=pa.array(grams, pa.binary()).view(pa.string()),
            position=pa.array(positions, pa.int64()),
            before=context_arrays[0],
            after=context_arrays[1],
        )
        n_words = np.diff(words.offsets)
        return batches.make_struct_array(
            n_words=n_words,
            prints=batches.group_into_lists(
                np.array(text_indices), len(n_words), fingerprint_structs
            ),
        )


@dataclass(frozen=True)
class _DocumentScanner(_Winnower):
    """Fingerprints documents at each benchmark window length, keeping those fingerprints that pass the Bloom filter."""

    lengths: list[int]
    sieve: Broadcast

    def prints(self, texts: pa.Array) -> pa.Array:
        words = TokenizedWords(texts, ALPHANUMERIC)
        fingerprints = []
        for window_length in self.lengths:
            anchors = self._winnow(words, window_length)
            bits = anchors.hashes % _BLOOM_FILTER_BITS
            might_match = self.sieve.value[bits // 64] >> bits % 64 & 1 == 1
            fingerprints += self._in_context(
                words, anchors.where(might_match), window_length
            )
        return self._by_text(words, fingerprints)
