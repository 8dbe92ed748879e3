"""Helpers for processing Arrow batches as flat NumPy arrays on executors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays are tens of times larger than the input text and should fit in the CPU cache.
SLICE_BYTES = 1 << 17


def iter_slices(offsets: np.ndarray, max_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of consecutive items totaling at most `max_size`. An oversized item gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1,
        )
        yield slice(start, end)
        start = end


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' bytes, and each text's start offset followed by the final end offset."""
    has_large_offsets = pa.types.is_large_binary(
        texts.type
    ) or pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(
        offsets,
        np.int64 if has_large_offsets else np.int32,
        texts.offset + len(texts) + 1,
    )[texts.offset :]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets.astype(np.int64) - offsets[0],
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent item for each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges, in input order."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def merge_spans(
    row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge each row's overlapping or adjacent spans. Spans must be sorted, with positions increasing across rows."""
    running_max_end = np.maximum.accumulate(ends)
    is_span_start = run_start_mask(row_indices)
    is_span_start[1:] |= starts[1:] > running_max_end[:-1]
    return (
        row_indices[is_span_start],
        starts[is_span_start],
        running_max_end[np.roll(is_span_start, -1)],
    )


def spans_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length `size` that is true inside the given sorted, disjoint spans."""
    boundaries = np.concatenate(([0], np.column_stack((starts, ends)).ravel(), [size]))
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 1, np.diff(boundaries))


def make_struct_array(**fields: np.ndarray | pa.Array | list) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def make_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def group_into_lists(
    row_indices: np.ndarray, num_rows: int, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Group values into one list for each of `num_rows` rows. Values must be sorted by row index."""
    return make_list_array(
        np.searchsorted(row_indices, np.arange(num_rows + 1)), values
    )


def flatten_lists(list_array: pa.ListArray, *fields: str) -> tuple[np.ndarray, ...]:
    """Return each element's row index, then the flattened values or given struct fields. Null lists count as empty."""
    values = list_array.flatten()
    row_indices = np.repeat(
        np.arange(len(list_array)), list_array.value_lengths().fill_null(0).to_numpy()
    )
    columns = [values.field(name) for name in fields] or [values]
    return row_indices, *(column.to_numpy(zero_copy_only=False) for column in columns)


def make_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from bytes and offsets. This is the inverse of `byte_view`."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def remove_spans(
    texts: pa.Array, row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.BinaryArray:
    """Remove sorted, disjoint spans from the texts. Span positions are offsets into their `byte_view`."""
    data, offsets = byte_view(texts)
    removed_sizes = np.bincount(row_indices, ends - starts, len(texts)).astype(np.int64)
    return make_binary_array(
        data[~spans_to_mask(starts, ends, len(data))],
        offsets - sizes_to_offsets(removed_sizes),
    )


def spell(tokens: pa.BinaryArray, token_ids: pa.ListArray) -> pa.BinaryArray:
    """Decode each list of token ids to bytes. Null lists decode to null, and null or unknown ids are skipped."""
    flat_ids = token_ids.flatten().fill_null(-1).to_numpy()
    token_indices = pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(tokens)))
    data, token_offsets = byte_view(tokens.take(token_indices))
    decoded = make_binary_array(
        data,
        token_offsets[
            sizes_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
        ],
    )
    return pc.if_else(token_ids.is_valid(), decoded, None)
