"""Vectorized 64-bit hashing of words and n-grams over batches of texts. Arithmetic wraps on overflow."""

import re
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyhouse.llm.batches import byte_view, offsets_to_parent_indices, run_start_mask

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MIXER = 0xBF58476D1CE4E5B9
_SECOND_MIXER = 0x94D049BB133111EB
_MODULUS = 1 << 64
_LOW_32_MASK = np.uint64(0xFFFFFFFF)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(_FIRST_MIXER)
    values ^= values >> 27
    values *= np.uint64(_SECOND_MIXER)
    values ^= values >> 31
    return values


def random_values(count: int, seed: int) -> np.ndarray:
    """Generate pseudo-random 64-bit values that are reproducible across machines and NumPy versions."""
    return mix64(
        np.arange(1, count + 1, dtype=np.uint64) * np.uint64(_GOLDEN)
        + np.uint64(seed % _MODULUS)
    )


def _build_byte_table(word_byte_pattern: bytes) -> np.ndarray:
    """Build a lookup table of per-byte hash values. Delimiters map to zero, and ASCII letters are case-folded."""
    lowercase_bytes = bytes(range(256)).lower()
    is_word_byte = [
        re.match(word_byte_pattern, bytes([byte])) is not None
        for byte in lowercase_bytes
    ]
    return random_values(256, seed=0)[list(lowercase_bytes)] * np.array(
        is_word_byte, np.uint64
    )


# Two tokenization modes: split on ASCII whitespace, or take runs of ASCII letters, digits and non-ASCII bytes.
NON_SPACE = _build_byte_table(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = _build_byte_table(rb"[0-9a-z\x80-\xFF]")


class TokenizedWords:
    """The words of a batch of texts, flattened. Text i has the words from `offsets[i]` up to `offsets[i + 1]`."""

    def __init__(self, texts: pa.Array, byte_table: np.ndarray):
        self.data, self.byte_offsets = byte_view(texts)
        n_bytes = len(self.data)
        values = byte_table.take(self.data)
        is_word_byte = values != 0
        continues_word = np.zeros(n_bytes + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.byte_offsets] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)

        # Compute polynomial hash terms over the whole buffer, then shift each word's sum back to position zero.
        powers = np.cumprod(np.broadcast_to(np.uint64(_GOLDEN), n_bytes))
        values *= powers
        shifted = (
            np.add.reduceat(values, self.starts) * powers[n_bytes - 1 - self.starts]
        )
        self.hashes = mix64(shifted * np.uint64(pow(_GOLDEN, -n_bytes, _MODULUS)))

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return offsets_to_parent_indices(self.offsets)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word (inclusive) to the end of its text."""
        return remaining(self.offsets)

    def grams(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every n-gram of `length` words that lies within a single text."""
        gram_starts = np.flatnonzero(self.remaining >= length)
        return gram_starts, ngram_hashes(self.hashes, length)[gram_starts]

    def spell(self, start: int, end: int) -> list[bytes]:
        """Return the words in `[start, end)` as bytes, with ASCII letters lowercased."""
        return [
            self.data[a:b].tobytes().lower()
            for a, b in zip(self.starts[start:end], self.ends[start:end])
        ]


def remaining(offsets: np.ndarray) -> np.ndarray:
    """Count the elements from each element (inclusive) to the end of its segment."""
    return np.repeat(offsets[1:], np.diff(offsets)) - np.arange(offsets[-1])


def ngram_hashes(symbols: np.ndarray, length: int) -> np.ndarray:
    """Hash every n-gram of `length` symbols, using repeated doubling in about log2(`length`) passes."""
    hashes, current_length = symbols, 1
    for bit in bin(length)[3:]:
        hashes = (
            hashes[:-current_length]
            * np.uint64(pow(_FIRST_MIXER, current_length, _MODULUS))
            + hashes[current_length:]
        )
        current_length *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(_FIRST_MIXER) + symbols[current_length:]
            current_length += 1
    return mix64(hashes)


class Anchors(NamedTuple):
    """Selected n-grams. N-gram i is the minimizer of `windows[i]` consecutive windows, starting at `firsts[i]`."""

    owners: np.ndarray
    positions: np.ndarray
    hashes: np.ndarray
    firsts: np.ndarray
    windows: np.ndarray

    def where(self, mask: np.ndarray) -> "Anchors":
        return self._make(values[mask] for values in self)


def select_minimizers(
    symbols: np.ndarray, offsets: np.ndarray, gram_length: int, window: int
) -> Anchors:
    """Select the n-gram with the minimum hash in every `window` symbols of a text. Ties go to the leftmost.

    The selection depends only on the window's contents, so identical windows select the same n-gram at
    the same offset regardless of their position. Adjacent windows usually share a minimizer.
    """
    hashes = ngram_hashes(symbols, gram_length)
    packed_minima = (hashes & ~_LOW_32_MASK) | np.arange(len(hashes), dtype=np.uint64)
    grams_per_window = window - gram_length + 1
    grams_covered = 1
    while grams_covered < grams_per_window:
        step = min(grams_covered, grams_per_window - grams_covered)
        packed_minima = np.minimum(packed_minima[:-step], packed_minima[step:])
        grams_covered += step
    window_starts = np.flatnonzero(remaining(offsets) >= window)
    min_positions = (packed_minima[window_starts] & _LOW_32_MASK).view(np.int64)
    run_starts = np.flatnonzero(run_start_mask(min_positions))
    positions = min_positions[run_starts]
    text_indices = np.searchsorted(offsets, positions, side="right") - 1
    window_counts = np.diff(run_starts, append=len(min_positions))
    return Anchors(
        text_indices,
        positions,
        hashes[positions].view(np.int64),
        window_starts[run_starts],
        window_counts,
    )
