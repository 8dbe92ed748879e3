"""Token counts per document section or field.

Tokenizing sections separately would give wrong counts, because tokens can merge across section
boundaries. Instead, each document is tokenized once, as a model would see it, and the tokens'
character spans are joined to the section spans.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, concat_ws, length, lit, struct, transform

from tallyhouse.llm import batches
from tallyhouse.llm.byte_pairs import BytePairVocabulary
from tallyhouse.llm.columns import apply_text_udf, to_valid_unicode
from tallyhouse.llm.documents import with_struct_fields

# How to attribute a token that overlaps several sections: to the first section, to the one with the
# largest character overlap (ties go to the first), or to each in proportion to its overlap.
ATTRIBUTION_RULES = ("first", "majority", "proportional")

_SECTION_FIELDS = (
    "name: string, start: long, end: long, n_tokens: double, n_crossing: long"
)
_COUNTS_SCHEMA = f"struct<n_tokens: long, n_unattributed: long, sections: array<struct<{_SECTION_FIELDS}>>>"


def count_tokens(
    docs: DataFrame,
    vocabulary: BytePairVocabulary,
    sections: Column,
    rule: str = "majority",
) -> DataFrame:
    """Add `n_tokens` (total tokens in `text`), `n_unattributed` (tokens that overlap no section) and `sections`.

    Input sections are an array of (`name`, `start`, `end`) with zero-based, end-exclusive character
    offsets. They are returned sorted by start, each with the `n_tokens` attributed to it by `rule`
    and `n_crossing`, the number of tokens that cross its boundaries. Section counts and
    `n_unattributed` sum to the total.

    Null text and null section arrays are treated as empty. Spans are clipped to the text, and a null
    bound defaults to the start or end of the text. Where sections overlap, the shared characters
    belong to the one that starts first. Rows are counted independently, including duplicates.
    Output columns overwrite existing columns of the same name.
    """
    return _with_token_counts(docs, vocabulary, to_valid_unicode(), sections, rule)


def count_field_tokens(
    df: DataFrame,
    vocabulary: BytePairVocabulary,
    fields: Sequence[str],
    separator: str = "\n",
    rule: str = "majority",
) -> DataFrame:
    """Like `count_tokens`, but concatenate `fields` with one section per field. Nulls are treated as empty."""
    values = [to_valid_unicode(name) for name in fields]
    sections, start = [], lit(0)
    for name, value in zip(fields, values):
        end = start + length(value)
        sections.append(
            struct(lit(name).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end + len(separator)
    return _with_token_counts(
        df, vocabulary, concat_ws(separator, *values), array(*sections), rule
    )


def count_line_tokens(
    docs: DataFrame, vocabulary: BytePairVocabulary, rule: str = "majority"
) -> DataFrame:
    """Like `count_tokens`, but with one section per line (including its newline), named by 1-based line number."""
    attribute_fn = partial(_attribute_tokens, vocabulary, _validate_rule(rule))
    return with_struct_fields(
        docs,
        apply_text_udf(
            lambda texts: attribute_fn(texts, _build_line_sections(texts)),
            _COUNTS_SCHEMA,
            to_valid_unicode(),
        ),
    )


def _with_token_counts(
    df: DataFrame,
    vocabulary: BytePairVocabulary,
    text: Column,
    sections: Column,
    rule: str,
) -> DataFrame:
    field_types = {"name": "string", "start": "long", "end": "long"}
    typed_sections = transform(
        sections,
        lambda section: struct(
            *(
                section[name].cast(dtype).alias(name)
                for name, dtype in field_types.items()
            )
        ),
    )
    return with_struct_fields(
        df,
        apply_text_udf(
            partial(_attribute_tokens, vocabulary, _validate_rule(rule)),
            _COUNTS_SCHEMA,
            text,
            typed_sections,
        ),
    )


def _validate_rule(rule: str) -> str:
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"the rule must be one of {ATTRIBUTION_RULES}")
    return rule


def _build_line_sections(texts: pa.Array) -> pa.ListArray:
    lines = pc.split_pattern(texts, "\n")
    offsets = lines.offsets.to_numpy()
    line_offsets = batches.sizes_to_offsets(pc.utf8_length(lines.values).to_numpy() + 1)
    first_lines = offsets[batches.offsets_to_parent_indices(offsets)]
    names = pa.array(np.arange(len(first_lines)) - first_lines + 1).cast(pa.string())
    text_starts = line_offsets[first_lines]
    return batches.make_list_array(
        offsets,
        batches.make_struct_array(
            name=names,
            start=line_offsets[:-1] - text_starts,
            end=line_offsets[1:] - text_starts,
        ),
    )


def _attribute_tokens(
    vocabulary: BytePairVocabulary, rule: str, texts: pa.Array, sections: pa.ListArray
) -> pa.Array:
    """Attribute tokens to sections for a batch of texts, using character offsets into the concatenated batch."""
    token_ids, token_offsets = vocabulary.encode(texts)
    data, byte_offsets = batches.byte_view(texts)
    byte_to_char_offset = batches.sizes_to_offsets(data & 0xC0 != 0x80)
    token_byte_offsets = batches.sizes_to_offsets(
        np.diff(batches.byte_view(vocabulary.tokens)[1])[token_ids]
    )
    # A token containing only part of a multi-byte character spans the whole character.
    token_starts = byte_to_char_offset[token_byte_offsets[:-1] + 1] - 1
    token_ends = byte_to_char_offset[token_byte_offsets[1:]]
    text_offsets = byte_to_char_offset[byte_offsets]
    text_indices, names, starts, ends = _resolve_section_overlaps(
        sections, text_offsets
    )

    # Interval join: both sides are sorted, so each section overlaps a contiguous range of tokens.
    first_tokens = np.searchsorted(token_ends, starts, side="right")
    counts = np.where(
        ends > starts, np.searchsorted(token_starts, ends) - first_tokens, 0
    )
    token_indices = batches.expand_ranges(first_tokens, counts)
    section_indices = np.repeat(np.arange(len(starts)), counts)
    overlap = np.minimum(token_ends[token_indices], ends[section_indices]) - np.maximum(
        token_starts[token_indices], starts[section_indices]
    )

    crosses_boundary = overlap < (token_ends - token_starts)[token_indices]
    section_counts = batches.make_struct_array(
        name=names,
        start=starts - text_offsets[text_indices],
        end=ends - text_offsets[text_indices],
        n_tokens=np.bincount(
            section_indices,
            _compute_token_shares(rule, token_indices, overlap),
            len(starts),
        ).astype(np.float64),
        n_crossing=np.bincount(
            section_indices[crosses_boundary], minlength=len(starts)
        ),
    )
    attributed_offsets = np.searchsorted(
        token_indices[batches.run_start_mask(token_indices)], token_offsets
    )
    return batches.make_struct_array(
        n_tokens=np.diff(token_offsets),
        n_unattributed=np.diff(token_offsets - attributed_offsets),
        sections=batches.group_into_lists(text_indices, len(texts), section_counts),
    )


def _resolve_section_overlaps(
    sections: pa.ListArray, text_offsets: np.ndarray
) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    """Return each section's text index, name, start and end, sorted and clipped so that no sections overlap."""
    text_indices, starts, ends = batches.flatten_lists(sections, "start", "end")
    text_starts = text_offsets[text_indices]
    text_lengths = np.diff(text_offsets)[text_indices]
    starts = text_starts + np.fmax(starts, 0).clip(0, text_lengths).astype(np.int64)
    ends = text_starts + np.fmin(ends, text_lengths).clip(0, text_lengths).astype(
        np.int64
    )
    order = np.lexsort((starts, text_indices))
    ends = np.maximum.accumulate(np.maximum(starts, ends)[order])
    starts = np.maximum(starts[order], np.concatenate(([0], ends))[:-1])
    return text_indices, sections.flatten().field("name").take(order), starts, ends


def _compute_token_shares(
    rule: str, token_indices: np.ndarray, overlap: np.ndarray
) -> np.ndarray:
    """Return the token fraction attributed to each (token, section) pair. Pairs must be sorted by token, then section."""
    is_first = batches.run_start_mask(token_indices)
    if rule == "first":
        return is_first
    if rule == "proportional":
        return overlap / np.bincount(token_indices, overlap)[token_indices]
    ambiguous_pairs = np.flatnonzero(~(is_first & np.roll(is_first, -1)))
    ranked_pairs = ambiguous_pairs[
        np.lexsort((-overlap[ambiguous_pairs], token_indices[ambiguous_pairs]))
    ]
    is_assigned = is_first.copy()
    is_assigned[ranked_pairs] = is_first[ambiguous_pairs]
    return is_assigned
