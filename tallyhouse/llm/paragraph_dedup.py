"""Corpus-wide exact and near-duplicate paragraph removal using MinHash LSH."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    first,
    inline,
    isnotnull,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm import batches, passages
from tallyhouse.llm.columns import apply_text_udf, merge_sorted_spans, to_utf8_bytes
from tallyhouse.llm.documents import (
    DOC_KEY,
    restore_doc_id,
    select_keyed_texts,
    unpack_rows,
    join_results,
)
from tallyhouse.llm.hashing import NON_SPACE, TokenizedWords, ngram_hashes
from tallyhouse.llm.minhash import Banding, cluster_similar_nodes
from tallyhouse.llm.passages import PassageMatcher
from tallyhouse.operators.joins import skewed_join
from tallyhouse.storage.scratch import Workspace

_PARAGRAPHS_SCHEMA = (
    "array<struct<first: long, end: long, digest: binary, buckets: array<long>>>"
)
_SKETCH_SCHEMA = (
    f"struct<paragraphs: {_PARAGRAPHS_SCHEMA}, anchors: {passages.ANCHORS_SCHEMA}>"
)
_RESULT_SCHEMA = "struct<text: binary, n_words: long, n_removed_words: long, removed: array<struct<start: long, end: long>>>"
# Order by end offset first, so a line repeated within a short text sorts before the whole-text paragraph.
_LOCATION_COLUMNS = [*DOC_KEY, "end", "first"]


@dataclass(frozen=True)
class DedupConfig:
    """Duplicate detection settings. Words are split on ASCII whitespace and compared ignoring ASCII case.

    A paragraph is a line of at least `min_words` words; shorter lines often repeat legitimately.
    A whole text of fewer than `passage_words` words also counts as a paragraph, but is never a duplicate
    of its own lines. If it is shorter than one shingle, it matches only exact copies.
    Two paragraphs match if the Jaccard similarity of their shingles is at least `threshold`, and
    clusters are the connected components of those matches. The LSH bands are tuned to find a pair exactly
    at the threshold with probability `recall`, so more similar pairs are almost always found. A sequence
    of `passage_words` words that occurs earlier is also a duplicate, regardless of line breaks.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    min_words: int = 20
    passage_words: int = 50
    recall: float = 0.999

    def __post_init__(self):
        if not 0 < self.shingle_words <= self.min_words or self.passage_words < 1:
            raise ValueError(
                "a paragraph must have room for a shingle, and a passage for a word"
            )


def remove_repeated_paragraphs(
    docs: DataFrame, config: DedupConfig = DedupConfig()
) -> DataFrame:
    """Deduplicate `text`, keeping the first paragraph of each cluster and the first occurrence of each passage.

    Preserves every row and adds `n_words`, `n_removed_words`, the `removed` spans of the original text
    (zero-based, end-exclusive byte offsets) and the `source_doc_ids` of the earlier occurrences. Each
    removed span includes one adjacent run of whitespace. Null text stays null, and fully duplicated text
    becomes blank. See `documents` for the handling of null ids, duplicate ids and other columns.
    """
    output_columns = {
        name: col("outcome")[name] for name in ("n_words", "n_removed_words", "removed")
    }
    source_ids = transform(coalesce("sources", array()), restore_doc_id)
    return unpack_rows(
        _remove_duplicate_spans(docs, config),
        {"text": col("text"), **output_columns, "source_doc_ids": source_ids},
    )


def strip_repeated_paragraphs(
    docs: DataFrame, config: DedupConfig = DedupConfig()
) -> DataFrame:
    """Like `remove_repeated_paragraphs`, but add no columns and drop rows whose words are all removed.

    If an `n_chars` column exists, it is recomputed for the rows whose text changed.
    """
    n_removed = col("outcome.n_removed_words")
    output_columns = {"text": col("text")}
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        output_columns["n_chars"] = when(n_removed > 0, length).otherwise(
            col("row.n_chars")
        )
    return unpack_rows(
        _remove_duplicate_spans(docs, config).where(
            (n_removed == 0) | (n_removed < col("outcome.n_words"))
        ),
        output_columns,
    )


def _remove_duplicate_spans(docs: DataFrame, config: DedupConfig) -> DataFrame:
    """Return each packed `row` with its deduplicated `text`, the removal `outcome` and the ids of its `sources`."""
    banding = Banding.tuned(config.threshold, config.recall)
    sketcher = _Sketcher(
        config.shingle_words,
        config.min_words,
        banding,
        PassageMatcher(config.passage_words),
    )
    texts = select_keyed_texts(docs)
    with Workspace(docs.sparkSession) as workspace:
        sketch = apply_text_udf(sketcher.sketch, _SKETCH_SCHEMA, col("text")).alias(
            "sketch"
        )
        sketches = workspace.store(
            texts.select(*DOC_KEY, sketch).select(*DOC_KEY, "sketch.*")
        )
        paragraphs = sketches.select(*DOC_KEY, inline("paragraphs"))
        with Workspace(docs.sparkSession) as cluster_workspace:
            duplicate_paragraphs = workspace.store(
                _find_duplicate_paragraphs(
                    cluster_workspace, texts, paragraphs, sketcher, config.threshold
                )
            )
        removed_spans = workspace.store(
            _group_spans_by_document(duplicate_paragraphs).select(
                *DOC_KEY, col("spans").alias("gone")
            )
        )
        duplicate_passages = sketcher.passages.repeats(
            workspace, texts, sketches.select(*DOC_KEY, "anchors"), removed_spans
        )
        spans_by_doc = workspace.keep(
            _group_spans_by_document(
                duplicate_paragraphs.unionByName(duplicate_passages)
            )
        )
    deduplicated = join_results(docs, spans_by_doc).withColumn(
        "outcome",
        apply_text_udf(
            _remove_word_spans, _RESULT_SCHEMA, to_utf8_bytes("row.text"), "spans"
        ),
    )
    return deduplicated.withColumn(
        "text", when(isnotnull("row.text"), col("outcome.text").cast("string"))
    )


def _find_duplicate_paragraphs(
    workspace: Workspace,
    texts: DataFrame,
    paragraphs: DataFrame,
    sketcher: "_Sketcher",
    threshold: float,
) -> DataFrame:
    """Return the location of each paragraph entirely after the first in its cluster, with that first one's id as `source`."""
    # Collapse exact duplicates into one node keyed by its earliest location, so each cluster's minimum node is the one to keep.
    nodes = paragraphs.groupBy("digest").agg(
        F.min(struct(*_LOCATION_COLUMNS)).alias("node"),
        count("*").alias("copies"),
        first("buckets").alias("buckets"),
    )
    nodes = workspace.store(nodes)
    bucket_members = workspace.store(_find_bucket_collisions(workspace, nodes))

    candidates_by_doc = bucket_members.groupBy("node.id", "node.variant").agg(
        collect_set("node").alias("nodes")
    )
    shingles = apply_text_udf(
        sketcher.shingles, "array<array<long>>", col("text"), "nodes"
    ).alias("shingles")
    shingle_sets = (
        skewed_join(texts, candidates_by_doc, DOC_KEY)
        .select("nodes", shingles)
        .select(inline(arrays_zip("nodes", "shingles")))
    )
    shingle_sets = shingle_sets.select(
        col("nodes").alias("node"), array_distinct("shingles").alias("elements")
    )
    roots = cluster_similar_nodes(
        workspace,
        bucket_members,
        workspace.store(shingle_sets.dropDuplicates(["node"])),
        threshold,
    )

    clustered = nodes.join(roots, "node", "left").where(
        (col("copies") > 1) | isnotnull("root")
    )
    with_canonical = skewed_join(
        paragraphs,
        clustered.select("digest", coalesce("root", "node").alias("kept")),
        "digest",
    )
    in_other_doc = (col("id") != col("kept.id")) | (
        col("variant") != col("kept.variant")
    )
    duplicates = with_canonical.where(in_other_doc | (col("first") >= col("kept.end")))
    return duplicates.select(*_LOCATION_COLUMNS, col("kept.id").alias("source"))


def _find_bucket_collisions(workspace: Workspace, nodes: DataFrame) -> DataFrame:
    """Return `bucket`, `size` and `node` for buckets with multiple nodes. The large shuffles carry only two longs per row."""
    tagged = nodes.withColumn("tag", xxhash64("digest"))
    entries = tagged.select("tag", explode("buckets").alias("bucket"))
    shared_buckets = workspace.store(
        entries.groupBy("bucket").agg(count("*").alias("size")).where(col("size") > 1)
    )
    return (
        skewed_join(entries, shared_buckets, "bucket")
        .join(tagged.select("tag", "node"), "tag")
        .drop("tag")
    )


def _group_spans_by_document(duplicates: DataFrame) -> DataFrame:
    spans = merge_sorted_spans(
        sort_array(collect_set(struct("first", "end"))), "first", "end"
    )
    return duplicates.groupBy(*DOC_KEY).agg(
        spans.alias("spans"), sort_array(collect_set("source")).alias("sources")
    )


def _line_start_mask(words: TokenizedWords) -> np.ndarray:
    """Return a mask of the words that start a line, with a trailing True sentinel for the end of the last line."""
    is_line_start = np.zeros(len(words.starts) + 1, bool)
    is_line_start[
        np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))
    ] = True
    is_line_start[words.offsets] = True
    return is_line_start


@dataclass(frozen=True)
class _Sketcher:
    shingle_words: int
    min_words: int
    banding: Banding
    passages: PassageMatcher

    def sketch(self, texts: pa.Array) -> pa.Array:
        words = TokenizedWords(texts, NON_SPACE)
        starts, ends = self._paragraphs(words)
        doc_indices = words.owners[starts]

        has_shingles = ends - starts >= self.shingle_words
        shingles, offsets = self._shingles(
            words, starts[has_shingles], ends[has_shingles]
        )
        buckets = self.banding.buckets(shingles, offsets[:-1])
        digests = [
            xxhash.xxh3_128_digest(words.hashes[start:end])
            for start, end in zip(starts, ends)
        ]
        paragraphs = batches.make_struct_array(
            first=starts - words.offsets[doc_indices],
            end=ends - words.offsets[doc_indices],
            digest=pa.array(digests, pa.binary()),
            buckets=batches.make_list_array(
                batches.sizes_to_offsets(has_shingles) * self.banding.bands,
                buckets.ravel(),
            ),
        )
        return batches.make_struct_array(
            paragraphs=batches.group_into_lists(doc_indices, len(texts), paragraphs),
            anchors=self.passages.anchors(words),
        )

    def shingles(self, texts: pa.Array, locations: pa.Array) -> pa.Array:
        """Return the shingle hashes of the paragraphs at the given locations in each text."""
        words = TokenizedWords(texts, NON_SPACE)
        doc_indices, starts, ends = batches.flatten_lists(locations, "first", "end")
        shingles, offsets = self._shingles(
            words,
            words.offsets[doc_indices] + starts,
            words.offsets[doc_indices] + ends,
        )
        return batches.group_into_lists(
            doc_indices,
            len(texts),
            batches.make_list_array(offsets, shingles.view(np.int64)),
        )

    def _paragraphs(self, words: TokenizedWords) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end word indices of each long line and short text, sorted and deduplicated."""
        line_boundaries = np.flatnonzero(_line_start_mask(words))
        word_counts = np.diff(words.offsets)
        long_lines = np.column_stack((line_boundaries[:-1], line_boundaries[1:]))[
            np.diff(line_boundaries) >= self.min_words
        ]
        short_texts = np.column_stack((words.offsets[:-1], words.offsets[1:]))[
            (word_counts > 0) & (word_counts < self.passages.length)
        ]
        spans = np.unique(np.concatenate((long_lines, short_texts)), axis=0)
        return spans[:, 0], spans[:, 1]

    def _shingles(
        self, words: TokenizedWords, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        counts = ends - starts - self.shingle_words + 1
        return ngram_hashes(words.hashes, self.shingle_words)[
            batches.expand_ranges(starts, counts)
        ], batches.sizes_to_offsets(counts)


def _remove_word_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove each word span with its leading whitespace, or its trailing whitespace where that preserves a line break."""
    words = TokenizedWords(texts, NON_SPACE)
    doc_indices, starts, ends = batches.flatten_lists(spans, "first", "end")
    starts = words.offsets[doc_indices] + starts
    ends = words.offsets[doc_indices] + ends
    trim_trailing = _line_start_mask(words)[starts] & (
        ends < words.offsets[doc_indices + 1]
    )
    trim_leading = ~trim_trailing & (starts > words.offsets[doc_indices])
    byte_starts = np.where(trim_leading, words.ends[starts - 1], words.starts[starts])
    byte_ends = np.where(
        trim_trailing, words.starts.take(ends, mode="clip"), words.ends[ends - 1]
    )

    doc_byte_offsets = words.byte_offsets[doc_indices]
    removed = batches.make_struct_array(
        start=byte_starts - doc_byte_offsets, end=byte_ends - doc_byte_offsets
    )
    return batches.make_struct_array(
        text=batches.remove_spans(texts, doc_indices, byte_starts, byte_ends),
        n_words=np.diff(words.offsets),
        n_removed_words=np.bincount(doc_indices, ends - starts, len(texts)).astype(
            np.int64
        ),
        removed=batches.group_into_lists(doc_indices, len(texts), removed),
    )
