"""Depth-limited suffix array construction using bucket-pointer refinement.

Based on Schürmann and Stoye, "An incomplex algorithm for fast suffix array construction" (2007).
"""

import numpy as np

from tallyhouse.llm.batches import run_start_mask

_Q_GRAM = 8


def build_suffix_array(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of `data`, sorted by the first `depth` bytes, and each suffix's bucket id.

    Suffixes with equal prefixes share a bucket, whose id is its last 1-based position in the
    suffix array. The initial buckets come from q-grams. Each bucket with multiple suffixes is then
    split by the buckets of the suffixes starting `offset` bytes later. Those are already refined to
    the same depth, so each pass can double the depth (prefix doubling) without comparing bytes again.
    """
    size = len(data)
    sorted_depth = min(_Q_GRAM, depth)
    padded = np.concatenate((data, np.zeros(_Q_GRAM, np.uint8)))
    sort_keys = np.ndarray(size, ">u8", padded, strides=1).astype(np.uint64) >> 8 * (
        _Q_GRAM - sorted_depth
    )

    suffix_array = np.arange(size)
    bucket_ids = np.zeros(size + depth, np.int64)
    active_positions = np.arange(size)
    while len(active_positions):
        order = np.argsort(sort_keys)
        active_suffixes = suffix_array[active_positions] = suffix_array[
            active_positions[order]
        ]
        bucket_starts = np.flatnonzero(run_start_mask(sort_keys[order]))
        bucket_sizes = np.diff(bucket_starts, append=len(active_suffixes))
        bucket_ids[active_suffixes] = np.repeat(
            active_positions[bucket_starts] + bucket_sizes, bucket_sizes
        )
        if sorted_depth == depth:
            break
        is_tied = np.repeat(bucket_sizes > 1, bucket_sizes)
        active_positions = active_positions[is_tied]
        active_suffixes = active_suffixes[is_tied]
        offset = min(sorted_depth, depth - sorted_depth)
        sort_keys = (
            bucket_ids[active_suffixes] << 32 | bucket_ids[active_suffixes + offset]
        )
        sorted_depth += offset
    return suffix_array, bucket_ids[:size]
