"""Column helpers for applying NumPy-based Arrow UDFs to text in bounded-size slices."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from tallyhouse.llm.batches import (
    SLICE_BYTES,
    byte_view,
    group_into_lists,
    merge_spans,
    iter_slices,
    make_struct_array,
    flatten_lists,
)
from tallyhouse.session import set_default_conf


def to_utf8_bytes(text_col: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(text_col), lit("")).cast("binary")


def to_valid_unicode(text_col: str = "text") -> Column:
    """Make a text column safe to decode by replacing null with an empty string and malformed bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(text_col), lit("")))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batch size, because batches and their results are allocated outside the executor's heap."""
    set_default_conf(spark, "spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def apply_text_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    text: Column,
    *extra_cols: Column | str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func(texts, *extra_cols)` as an Arrow UDF. `func` must return an array of the same length as its inputs.

    Each call receives whole texts totaling about `slice_bytes`, or a single longer text.
    """

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        row_slices = iter_slices(byte_view(columns[0])[1], slice_bytes)
        return pa.concat_arrays(
            [
                func(*(column[row_slice] for column in columns))
                for row_slice in row_slices
            ]
        )

    limit_arrow_batch_size(SparkSession.active())
    # Mark the UDF nondeterministic so the optimizer doesn't evaluate it again for a filter on its result.
    return arrow_udf(apply_in_slices, return_type).asNondeterministic()(
        text, *extra_cols
    )


def merge_sorted_spans(
    sorted_spans: Column, start_field: str, end_field: str
) -> Column:
    """Merge overlapping or adjacent spans in a sorted array, returning structs with the same two fields."""

    def merge_batch(spans: pa.Array) -> pa.Array:
        row_indices, starts, ends = flatten_lists(spans, start_field, end_field)
        row_indices, starts, ends = merge_spans(
            row_indices, (row_indices << 32) + starts, (row_indices << 32) + ends
        )
        merged_spans = make_struct_array(
            **{
                start_field: starts - (row_indices << 32),
                end_field: ends - (row_indices << 32),
            }
        )
        return group_into_lists(row_indices, len(spans), merged_spans)

    return arrow_udf(
        merge_batch, f"array<struct<{start_field}: long, {end_field}: long>>"
    )(sorted_spans)
