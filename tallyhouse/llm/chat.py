"""Chat template that encodes conversations as token sequences with a loss mask, and decodes them.

A turn is formatted as `<turn>` role `<text>` content `</turn>`. Role and content are tokenized
separately and the three reserved ids are inserted around them, so no token crosses a loss mask
boundary and content can't inject a turn. Control token strings in content are also escaped, so
the decoded text is as unambiguous as the token ids.
"""

import re
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    expr,
    isnull,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    sort_array,
    struct,
    transform,
    zip_with,
)

from tallyhouse.llm import batches
from tallyhouse.llm.byte_pairs import BytePairVocabulary
from tallyhouse.llm.columns import limit_arrow_batch_size, to_valid_unicode
from tallyhouse.operators.joins import null_safe_join
from tallyhouse.operators.ordering import add_exclusive_running_sum
from tallyhouse.storage.scratch import Workspace, materialize

# Control tokens in id order. Their ids come after the vocabulary and its end-of-text id.
CONTROL_TOKENS = ("<turn>", "<text>", "</turn>")
PART_BYTES = 1 << 17

_ESCAPE_PATTERN = (
    r"\\|<(?=" + "|".join(re.escape(token[1:]) for token in CONTROL_TOKENS) + ")"
)
_TURN_SORT_COLUMNS = ["unnumbered", "turn", "role", "text"]
_DECODED_SCHEMA = (
    "struct<formatted: binary, segments: array<binary>, loss_text: binary>"
)


def escape(text: Column) -> Column:
    """Escape backslashes by doubling them and control tokens by inserting a backslash, as in `<\\/turn>`."""
    return regexp_replace(text, _ESCAPE_PATTERN, r"$0\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"(?s)\\(.)", "$1")


def _split_conversations(turns: DataFrame, part_bytes: int) -> DataFrame:
    """Collect the sorted `turns` of each conversation `part`. Only long conversations need more than one shuffle."""
    clean_turns = turns.select(
        "conv_id",
        "turn",
        *(to_valid_unicode(name).alias(name) for name in ("role", "text")),
    )
    turn_size = octet_length("role") + octet_length("text") + len(CONTROL_TOKENS)
    clean_turns = clean_turns.withColumns(
        {"unnumbered": isnull("turn"), "size": turn_size}
    )
    conv_sizes = clean_turns.groupBy("conv_id").agg(F.sum("size").alias("size"))
    long_conv_ids = materialize(
        conv_sizes.where(col("size") > part_bytes).select("conv_id")
    )
    with Workspace(turns.sparkSession) as workspace:
        # A unique tiebreaker lets the sort spread large numbers of duplicate rows across partitions.
        row_id = monotonically_increasing_id()
        long_turns = workspace.store(
            null_safe_join(
                clean_turns, long_conv_ids, ["conv_id"], "left_semi"
            ).withColumn("copy", row_id)
        )
        turns_with_offsets = add_exclusive_running_sum(
            long_turns, "start", "size", ["conv_id"], [*_TURN_SORT_COLUMNS, "copy"]
        )
    return (
        null_safe_join(clean_turns, long_conv_ids, ["conv_id"], "left_anti")
        .unionByName(turns_with_offsets, allowMissingColumns=True)
        .groupBy(
            "conv_id",
            expr(f"coalesce(start div {part_bytes}, 0) AS part"),
            isnull("start").alias("is_whole"),
        )
        .agg(sort_array(collect_list(struct(*_TURN_SORT_COLUMNS))).alias("turns"))
    )


@dataclass
class ChatTemplate:
    """A template whose loss mask covers `trained_roles` content and, with `train_on_end`, their end-of-turn token."""

    vocabulary: BytePairVocabulary
    trained_roles: tuple[str, ...] = ("assistant",)
    train_on_end: bool = False

    @property
    def reserved_ids(self) -> range:
        return range(
            self.vocabulary.size + 1, self.vocabulary.size + 1 + len(CONTROL_TOKENS)
        )

    def format(self, turns: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
        """Encode (`conv_id`, `turn`, `role`, `text`) rows into `token_ids` and a `loss_mask` of equal length.

        A conversation of up to `part_bytes` becomes one row with `is_whole` set. Longer conversations are
        split into rows ordered by `part`, each holding the turns that start in the same `part_bytes` range.
        This keeps an arbitrarily long conversation out of any single row or task, without splitting a turn.

        Turns are sorted by turn number (nulls last), then by role and text. Duplicate rows are kept as
        separate turns. A null role or text is treated as empty, and rows with a null `conv_id` form one
        conversation. Other columns are ignored.
        """

        def prepare_turn(turn: Column) -> Column:
            is_trained = turn.role.isin(*self.trained_roles)
            return struct(
                escape(turn.role).alias("role"),
                escape(turn.text).alias("text"),
                is_trained.alias("trained"),
            )

        def assemble(parts: pa.Array) -> pa.Array:
            return self._assemble(parts)

        limit_arrow_batch_size(turns.sparkSession)
        assemble_udf = arrow_udf(
            assemble, "struct<token_ids: array<int>, loss_mask: array<boolean>>"
        )
        assembled = _split_conversations(turns, part_bytes).withColumn(
            "sequence", assemble_udf(transform("turns", prepare_turn))
        )
        return assembled.select("conv_id", "part", "is_whole", "sequence.*")

    def read_back(self, sequences: DataFrame) -> DataFrame:
        """Decode the output of `format` into `formatted` text, `turns` (role, text) and the masked `loss_text`."""

        def decode(token_ids: pa.Array, loss_masks: pa.Array) -> pa.Array:
            return self._decode(token_ids, loss_masks)

        limit_arrow_batch_size(sequences.sparkSession)
        decoded = sequences.withColumn(
            "decoded", arrow_udf(decode, _DECODED_SCHEMA)("token_ids", "loss_mask")
        )
        segments = transform(
            "decoded.segments", lambda segment: unescape(segment.cast("string"))
        )
        roles = F.filter("segments", lambda _, index: index % len(CONTROL_TOKENS) == 0)
        texts = F.filter("segments", lambda _, index: index % len(CONTROL_TOKENS) == 1)
        turns = zip_with(
            roles,
            texts,
            lambda role, text: struct(role.alias("role"), text.alias("text")),
        )
        return decoded.withColumn("segments", segments).select(
            "conv_id",
            "part",
            "is_whole",
            col("decoded.formatted").cast("string").alias("formatted"),
            turns.alias("turns"),
            unescape(col("decoded.loss_text").cast("string")).alias("loss_text"),
        )

    @cached_property
    def _tokens(self) -> pa.BinaryArray:
        return pa.concat_arrays(
            [self.vocabulary.tokens, pa.array(["", *CONTROL_TOKENS], pa.binary())]
        )

    def _assemble(self, parts: pa.ListArray) -> pa.Array:
        turns = parts.flatten()
        role_ids, role_offsets = self.vocabulary.encode(turns.field("role"))
        text_ids, text_offsets = self.vocabulary.encode(turns.field("text"))
        role_sizes = np.diff(role_offsets)
        text_sizes = np.diff(text_offsets)
        turn_offsets = batches.sizes_to_offsets(
            role_sizes + text_sizes + len(CONTROL_TOKENS)
        )
        turn_starts = turn_offsets[:-1]
        text_starts = turn_offsets[:-1] + role_sizes + 2
        turn_ends = turn_offsets[1:] - 1

        token_ids = np.empty(turn_offsets[-1], np.int32)
        token_ids[turn_starts], token_ids[text_starts - 1], token_ids[turn_ends] = (
            self.reserved_ids
        )
        token_ids[batches.expand_ranges(turn_starts + 1, role_sizes)] = role_ids
        token_ids[batches.expand_ranges(text_starts, text_sizes)] = text_ids

        # Build the mask as the cumulative sum of a difference array: +1 where trained content starts, -1 where it ends.
        is_trained = turns.field("trained").to_numpy(zero_copy_only=False)
        deltas = np.zeros(len(token_ids) + 1, np.int8)
        deltas[text_starts[is_trained]] += 1
        deltas[turn_ends[is_trained] + self.train_on_end] -= 1
        mask = np.cumsum(deltas[:-1]) > 0

        offsets = turn_offsets[
            batches.sizes_to_offsets(parts.value_lengths().to_numpy())
        ]
        return batches.make_struct_array(
            token_ids=batches.make_list_array(offsets, token_ids),
            loss_mask=batches.make_list_array(offsets, mask),
        )

    def _decode(self, sequences: pa.ListArray, loss_masks: pa.ListArray) -> pa.Array:
        row_indices, token_ids = batches.flatten_lists(sequences)
        mask = batches.flatten_lists(loss_masks)[1]
        control_positions = np.flatnonzero(token_ids >= self.reserved_ids[0])
        # Decoding with the base vocabulary drops the reserved id at the start of each segment.
        segments = batches.spell(
            self.vocabulary.tokens,
            batches.make_list_array(
                np.append(control_positions, len(token_ids)), token_ids
            ),
        )
        return batches.make_struct_array(
            formatted=batches.spell(self._tokens, sequences),
            segments=batches.group_into_lists(
                row_indices[control_positions], len(sequences), segments
            ),
            loss_text=batches.spell(
                self._tokens,
                batches.group_into_lists(
                    row_indices[mask], len(sequences), token_ids[mask]
                ),
            ),
        )
