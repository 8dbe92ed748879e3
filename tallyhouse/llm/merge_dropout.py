"""Byte pair merging with dropout, based on Provilkov, Emelianenko and Voita, "BPE-Dropout" (2020).

Adjacent symbols that form a vocabulary piece are merge candidates in a priority queue. The candidate
with the lowest rank (leftmost on ties) is popped and either merged or skipped, depending on a keyed
hash. A merge enqueues the pairs that the new symbol forms with its two neighbours.

Symbols are split into runs, usually words, that no piece can span, so each run has its own queue.
"""

import heapq

import numpy as np
import pandas as pd

from tallyhouse.llm.hashing import mix64

# Sentinels: the rank of a pair that forms no piece, and the symbol at a position removed by a merge.
NO_MERGE = np.iinfo(np.int32).max
DELETED = -1

# Short runs are merged in vectorized lockstep, which is quadratic in run length. Longer runs each use a heap.
_MAX_LOCKSTEP_LENGTH = 64


class BpeMerger:
    """Applies a vocabulary's BPE merges in rank order, lowest first."""

    def __init__(
        self, pairs: np.ndarray, ranks: np.ndarray, pieces: np.ndarray, dropout: float
    ):
        self._pairs = pd.Index(pairs)
        self._ranks = np.append(ranks, NO_MERGE).astype(np.int32)
        self._pieces = np.append(pieces, DELETED).astype(np.int32)
        self._skip_below = round(dropout * (1 << 32))

    def merge(
        self, symbols: np.ndarray, dropout_keys: np.ndarray, run_offsets: np.ndarray
    ) -> np.ndarray:
        """Return the piece starting at each position, or `DELETED`. A pair uses the key at its right symbol's start."""
        merged = np.full(len(symbols), DELETED, np.int32)
        starts = run_offsets[:-1]
        lengths = np.diff(run_offsets)
        is_short = lengths <= _MAX_LOCKSTEP_LENGTH
        self._merge_in_lockstep(
            symbols, dropout_keys, starts[is_short], lengths[is_short], merged
        )
        for start, end in zip(starts[~is_short], run_offsets[1:][~is_short]):
            merged[start:end] = self._merge_by_heap(
                symbols[start:end], dropout_keys[start:end]
            )
        return merged

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up each pair's row in the merge tables. Returns -1, the sentinel row, if the pair forms no piece."""
        return self._pairs.get_indexer(pack_pair(left, right).ravel()).reshape(
            left.shape
        )

    def _is_skipped(self, dropout_keys: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        return (
            mix64(dropout_keys ^ pieces.astype(np.uint64) << 32) >> 32
            < self._skip_below
        )

    def _merge_in_lockstep(
        self,
        symbols: np.ndarray,
        dropout_keys: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        merged: np.ndarray,
    ) -> None:
        """Merge runs of equal length together, as rows of a position matrix, from longest to shortest.

        After a merge, a run moves to the batch that is one symbol shorter. It is finished once its queue is empty.
        """
        symbols = symbols.copy()
        candidates = np.full(len(symbols), -1)
        candidates[1:] = self._find(symbols[:-1], symbols[1:])
        ranks = self._ranks[candidates]
        pieces = self._pieces[candidates]
        max_length = lengths.max(initial=0)
        runs = np.empty((0, max_length), np.int64)
        for length in range(max_length, 1, -1):
            runs = np.concatenate(
                (runs, starts[lengths == length, None] + np.arange(length))
            )
            columns = self._take_best(runs, ranks, pieces, dropout_keys)
            finished = runs[columns == 0]
            merged[finished] = symbols[finished]

            runs = runs[columns > 0].ravel()
            columns = columns[columns > 0]
            flat_indices = np.arange(len(columns)) * length + columns
            symbols[runs[flat_indices - 1]] = pieces[runs[flat_indices]]
            with_prev = flat_indices[columns > 1]
            with_next = flat_indices[columns < length - 1]
            lefts = runs[np.concatenate((with_prev - 2, with_next - 1))]
            rights = runs[np.concatenate((with_prev - 1, with_next + 1))]
            candidates = self._find(symbols[lefts], symbols[rights])
            ranks[rights], pieces[rights] = (
                self._ranks[candidates],
                self._pieces[candidates],
            )
            runs = np.delete(runs, flat_indices).reshape(-1, length - 1)
        singletons = np.concatenate((runs.ravel(), starts[lengths == 1]))
        merged[singletons] = symbols[singletons]

    def _take_best(
        self,
        runs: np.ndarray,
        ranks: np.ndarray,
        pieces: np.ndarray,
        dropout_keys: np.ndarray,
    ) -> np.ndarray:
        """Pop each run's candidates until one isn't skipped. Return its right symbol's column, or 0 if none remain."""
        columns = np.zeros(len(runs), np.int64)
        pending = np.arange(len(runs))
        while len(pending):
            best_columns = ranks[runs[:, 1:]].argmin(axis=1) + 1
            positions = runs[np.arange(len(runs)), best_columns]
            has_candidate = ranks[positions] != NO_MERGE
            skipped = has_candidate & self._is_skipped(
                dropout_keys[positions], pieces[positions]
            )
            ranks[positions] = NO_MERGE
            columns[pending] = best_columns * has_candidate
            pending, runs = pending[skipped], runs[skipped]
        return columns

    def _merge_by_heap(self, run: np.ndarray, dropout_keys: np.ndarray) -> list[int]:
        symbols, size = run.tolist(), len(run)
        prev_index = list(range(-1, size))
        next_index = list(range(1, size + 2))
        heap = []

        def push_candidate(left: int, right: int) -> None:
            if (
                left >= 0
                and right < size
                and (packed_pair := symbols[left] << 32 | symbols[right]) in self._pairs
            ):
                row = self._pairs.get_loc(packed_pair)
                heapq.heappush(
                    heap, (int(self._ranks[row]), left, right, packed_pair, row)
                )

        for position in range(1, size):
            push_candidate(position - 1, position)
        while heap:
            _, left, right, packed_pair, row = heapq.heappop(heap)
            is_stale = symbols[left] << 32 | symbols[right] != packed_pair
            if (
                is_stale
                or self._is_skipped(
                    dropout_keys[right : right + 1], self._pieces[row : row + 1]
                )[0]
            ):
                continue
            symbols[left], symbols[right] = int(self._pieces[row]), DELETED
            next_index[left] = next_index[right]
            prev_index[next_index[left]] = left
            push_candidate(prev_index[left], left)
            push_candidate(left, next_index[left])
        return symbols


def pack_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right
