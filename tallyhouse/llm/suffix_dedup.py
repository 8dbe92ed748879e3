"""Exact substring deduplication using a partitioned suffix array.

A single suffix array would be many times the size of the corpus. However, suffixes only need to be
co-located if they share their first `length` bytes (their window), and equal windows select the
same anchor (minimizer). The steps are:

1. Split the texts into pieces: runs of consecutive windows that share a repeated anchor.
2. Deduplicate the pieces, keeping the earliest, so a passage's cost is independent of its frequency.
3. Partition the pieces by `route`, a key that starts as the anchor hash. Split skewed routes by
   hashing progressively more bytes around the anchor.
4. Build a suffix array for each block of routes using bucket-pointer refinement. The earliest
   window in each bucket is the first occurrence (the original).
5. Remove all other windows of the pieces from their texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    substring,
    xxhash64,
)

from tallyhouse.llm import batches
from tallyhouse.llm.anchors import filter_anchors, find_repeated_anchors, slot
from tallyhouse.llm.batches import byte_view, run_start_mask
from tallyhouse.llm.bucket_refinement import build_suffix_array
from tallyhouse.llm.columns import apply_text_udf, to_utf8_bytes
from tallyhouse.llm.documents import DOC_KEY, pack_rows, select_keyed_texts, unpack_rows
from tallyhouse.llm.hashing import Anchors, remaining, select_minimizers
from tallyhouse.operators.joins import skewed_join, union_all
from tallyhouse.storage.scratch import Workspace

_BLOCK_BYTES = 1 << 17
_SPLIT_FACTOR = 8
_PIECES_SCHEMA = "array<struct<route: long, start: long, lead: long, piece: binary>>"
_ORIGINALS_SCHEMA = "id long, variant long, start long, windows long"
_RESULT_SCHEMA = "struct<kept: binary, removed: array<struct<start: long, end: long>>>"


def remove_repeated_bytes(
    docs: DataFrame, length: int = 100, max_route_pieces: int = 1_000
) -> DataFrame:
    """Remove every byte of `text` covered by a `length`-byte substring that also occurs earlier.

    An earlier occurrence is one in an earlier document or at a lower offset in the same document,
    including overlapping ones. Substrings are matched against the original input and never span
    documents. Adds `kept`, the remaining bytes, which may split a multi-byte character, and
    `removed`, the maximal removed spans as end-exclusive byte offsets.

    Null text is treated as empty, and text shorter than `length` is unchanged. See `documents` for
    the handling of null ids, duplicate ids and other columns. `max_route_pieces` only tunes load
    balancing and does not affect the result.
    """
    if length < 1:
        raise ValueError("length must be positive")
    windows = _Windows(length)
    texts = select_keyed_texts(docs).withColumn("slot", slot())
    text = col("text")
    with Workspace(docs.sparkSession) as workspace:
        anchor_lists = texts.select(
            "slot",
            apply_text_udf(windows.anchor_hashes, "array<long>", text).alias("anchors"),
        )
        repeated_anchors = find_repeated_anchors(
            workspace, anchor_lists.select("slot", explode("anchors").alias("anchor"))
        )
        pieces = (
            skewed_join(texts, repeated_anchors, "slot")
            .select(
                *DOC_KEY,
                apply_text_udf(windows.pieces, _PIECES_SCHEMA, text, "anchors").alias(
                    "pieces"
                ),
            )
            .select(*DOC_KEY, inline("pieces"))
        )
        originals = (
            _split_skewed_routes(workspace, pieces, windows, max_route_pieces)
            .repartition("route")
            .sortWithinPartitions("route", *DOC_KEY, "start")
            .mapInArrow(windows.originals, _ORIGINALS_SCHEMA)
            .groupBy(slot())
            .agg(collect_list(struct("*")).alias("originals"))
        )
        slot_results = workspace.keep(repeated_anchors.join(originals, "slot", "left"))

    doc_originals = F.filter(
        "originals", lambda run: (run.id == col("id")) & (run.variant == col("variant"))
    )
    joined = skewed_join(
        pack_rows(docs).withColumn("slot", slot()), slot_results, "slot", "left"
    )
    joined = joined.withColumn(
        "outcome",
        apply_text_udf(
            windows.cut,
            _RESULT_SCHEMA,
            to_utf8_bytes("row.text"),
            "anchors",
            doc_originals,
        ),
    )
    return unpack_rows(
        joined, {"kept": col("outcome.kept"), "removed": col("outcome.removed")}
    )


def _split_skewed_routes(
    workspace: Workspace, pieces: DataFrame, windows: "_Windows", max_route_pieces: int
) -> DataFrame:
    """Deduplicate pieces, then split and re-key skewed routes until none exceeds `max_route_pieces` or can be split."""
    balanced_dfs, width = [], windows.leads
    while True:
        pieces = workspace.store(_deduplicate_pieces(pieces))
        skewed_routes = workspace.store(
            pieces.groupBy("route")
            .count()
            .where(col("count") > max_route_pieces)
            .select("route")
        )
        if width == 1 or skewed_routes.isEmpty():
            return union_all([*balanced_dfs, pieces])
        balanced_dfs.append(skewed_join(pieces, skewed_routes, "route", "left_anti"))
        width = max(1, width // _SPLIT_FACTOR)
        pieces = _split_into_bands(
            skewed_join(pieces, skewed_routes, "route", "left_semi"),
            windows.length,
            width,
        )


def _deduplicate_pieces(pieces: DataFrame) -> DataFrame:
    earliest = pieces.groupBy("route", "lead", "piece").agg(
        F.min(struct(*DOC_KEY, "start")).alias("place")
    )
    return earliest.select("route", "lead", "piece", "place.*")


def _split_into_bands(pieces: DataFrame, length: int, width: int) -> DataFrame:
    """Split pieces into bands of `width` windows by `lead`, the anchor's byte offset within the window.

    Equal windows have the same lead, so they fall into the same band and share its core: the bytes
    covered by every window in the band. The core is hashed into the new route.
    """
    lead = col("lead")
    last_window = F.length("piece") - length
    bands = sequence(floor((lead - last_window) / width), floor(lead / width))
    core_start = lead - col("band") * width
    first = greatest(core_start - (width - 1), lit(0))
    last = least(core_start, last_window)
    return pieces.withColumn("band", explode(bands)).select(
        *DOC_KEY,
        xxhash64(
            "route", "band", substring("piece", core_start + 1, length - width + 1)
        ).alias("route"),
        (col("start") + first).alias("start"),
        (lead - first).alias("lead"),
        substring("piece", first + 1, last - first + length).alias("piece"),
    )


@dataclass(frozen=True)
class _Windows:
    """Executor-side deduplication steps for a fixed window length."""

    length: int

    @property
    def leads(self) -> int:
        """Number of possible anchor offsets in a window. Higher values give fewer but shorter, less selective anchors."""
        return max(1, round(self.length * 0.64))

    def _anchors(self, data: np.ndarray, offsets: np.ndarray) -> Anchors:
        return select_minimizers(
            data.astype(np.uint64), offsets, self.length - self.leads + 1, self.length
        )

    def anchor_hashes(self, texts: pa.Array) -> pa.Array:
        anchors = self._anchors(*byte_view(texts))
        return batches.group_into_lists(anchors.owners, len(texts), anchors.hashes)

    def pieces(self, texts: pa.Array, repeated_anchors: pa.Array) -> pa.Array:
        """Return the first occurrence of each piece per text, since periodic text would otherwise emit nearly one per byte."""
        data, offsets = byte_view(texts)
        anchors = filter_anchors(self._anchors(data, offsets), repeated_anchors)
        ends = anchors.firsts + anchors.windows + self.length - 1
        content, first_index_by_piece = data.tobytes(), {}
        for index, (text_index, start, end) in enumerate(
            zip(anchors.owners.tolist(), anchors.firsts.tolist(), ends.tolist())
        ):
            first_index_by_piece.setdefault((text_index, content[start:end]), index)
        anchors = anchors.where(np.fromiter(first_index_by_piece.values(), np.int64))
        pieces = batches.make_struct_array(
            route=anchors.hashes,
            start=anchors.firsts - offsets[anchors.owners],
            lead=anchors.positions - anchors.firsts,
            piece=pa.array([piece for _, piece in first_index_by_piece], pa.binary()),
        )
        return batches.group_into_lists(anchors.owners, len(texts), pieces)

    def originals(
        self, sorted_pieces: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield runs of first-occurrence windows from pieces sorted by route, document key and start offset."""
        for block in _rebatch_by_route(sorted_pieces):
            data, offsets = byte_view(block["piece"])
            is_route_start = run_start_mask(block["route"].to_numpy())
            # Windows within a piece have distinct leads, so a single-piece route needs no refinement.
            needs_refinement = np.repeat(
                ~(is_route_start & np.roll(is_route_start, -1)), np.diff(offsets)
            )
            is_original = remaining(offsets) >= self.length
            is_original[needs_refinement] = self._first_of_bucket(
                data[needs_refinement], is_original[needs_refinement]
            )

            starts = np.flatnonzero(is_original)
            piece_indices, starts, ends = batches.merge_spans(
                batches.offsets_to_parent_indices(offsets)[starts], starts, starts + 1
            )
            start = (
                block["start"].to_numpy()[piece_indices]
                + starts
                - offsets[piece_indices]
            )
            keys = {name: block[name].take(piece_indices) for name in DOC_KEY}
            yield pa.record_batch(keys | {"start": start, "windows": ends - starts})

    def _first_of_bucket(self, data: np.ndarray, is_window: np.ndarray) -> np.ndarray:
        suffixes, buckets = build_suffix_array(data, self.length)
        suffixes = suffixes[is_window[suffixes]]
        is_first = np.zeros(len(data), bool)
        is_first[
            np.minimum.reduceat(
                suffixes, np.flatnonzero(run_start_mask(buckets[suffixes]))
            )
        ] = True
        return is_first

    def cut(
        self, texts: pa.Array, repeated_anchors: pa.Array, originals: pa.Array
    ) -> pa.Array:
        data, offsets = byte_view(texts)
        anchors = filter_anchors(self._anchors(data, offsets), repeated_anchors)
        is_duplicate = batches.spans_to_mask(
            anchors.firsts, anchors.firsts + anchors.windows, len(data)
        )
        text_indices, starts, counts = batches.flatten_lists(
            originals, "start", "windows"
        )
        is_duplicate[batches.expand_ranges(offsets[text_indices] + starts, counts)] = (
            False
        )

        starts = np.flatnonzero(is_duplicate)
        text_indices = np.searchsorted(offsets, starts, side="right") - 1
        text_indices, starts, ends = batches.merge_spans(
            text_indices, starts, starts + self.length
        )
        spans = batches.make_struct_array(
            start=starts - offsets[text_indices], end=ends - offsets[text_indices]
        )
        return batches.make_struct_array(
            kept=batches.remove_spans(texts, text_indices, starts, ends),
            removed=batches.group_into_lists(text_indices, len(texts), spans),
        )


def _rebatch_by_route(
    sorted_pieces: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Regroup batches into small blocks without splitting a route across blocks."""
    carryover = []
    for batch in sorted_pieces:
        batch = pa.concat_batches([*carryover, batch])
        route_offsets = np.append(
            np.flatnonzero(run_start_mask(batch["route"].to_numpy())), len(batch)
        )
        chunks = batches.iter_slices(
            byte_view(batch["piece"])[1][route_offsets], _BLOCK_BYTES
        )
        blocks = [
            batch[route_offsets[chunk.start] : route_offsets[chunk.stop]]
            for chunk in chunks
        ]
        yield from blocks[:-1]
        carryover = blocks[-1:]
    yield from carryover
