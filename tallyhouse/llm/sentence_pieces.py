"""SentencePiece encoding with seeded BPE dropout, and lossless decoding."""

from collections.abc import Callable
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    isnotnull,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm import batches
from tallyhouse.llm.byte_pairs import get_tokenizer_path
from tallyhouse.llm.columns import (
    limit_arrow_batch_size,
    apply_text_udf,
    to_valid_unicode,
    to_utf8_bytes,
)
from tallyhouse.llm.documents import unpack_rows
from tallyhouse.llm.merge_dropout import DELETED, BpeMerger, pack_pair

DEFAULT_FILE = "piece_bpe_32k.model"
DROPOUT = 0.1

_SPACE_MARKER = "▁"
_NUM_CODE_POINTS = 0x110000
# BPE merging runs many small steps, so use larger slices than other operators to amortize the overhead.
_SLICE_BYTES = 1 << 19


class SentencePieceVocabulary:
    """Lookup tables for a SentencePiece BPE model, loaded on the driver and broadcast.

    Lossless encoding requires byte fallback and no text normalization, so other models are rejected.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        model = sentencepiece.SentencePieceProcessor(
            model_file=path or get_tokenizer_path(DEFAULT_FILE)
        )
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        sample = "A  ﬁ\tＡ "
        normalized = model.normalize(sample).replace(_SPACE_MARKER, " ")
        if not all(map(model.is_byte, byte_ids)) or not normalized.endswith(sample):
            raise ValueError(
                "the model must have byte fallback and must not normalize text"
            )
        self.size = model.vocab_size()
        self.prefix = normalized.removesuffix(sample)
        self._tables = spark.sparkContext.broadcast(_tables(model, byte_ids))

    def __getitem__(self, name: str):
        return self._tables.value[name]


def _tables(model: sentencepiece.SentencePieceProcessor, byte_ids: list[int]) -> dict:
    vocab_size = model.vocab_size()
    special_token_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    regular_ids = [
        token_id
        for token_id in range(vocab_size)
        if not any(check(token_id) for check in special_token_checks)
    ]
    piece_to_id = {
        model.id_to_piece(token_id).replace(_SPACE_MARKER, " "): token_id
        for token_id in regular_ids
    }

    splits = (
        (piece[:i], piece[i:], piece)
        for piece in piece_to_id
        for i in range(1, len(piece))
    )
    merges = [
        [piece_to_id[part] for part in split]
        for split in splits
        if split[0] in piece_to_id and split[1] in piece_to_id
    ]
    left_ids, right_ids, merged_ids = np.array(merges, np.int32).reshape(-1, 3).T
    adjacent_pairs = {
        (piece_to_id[a], piece_to_id[b])
        for piece in piece_to_id
        for a, b in zip(piece, piece[1:])
        if a in piece_to_id and b in piece_to_id
    }
    id_to_bytes = {token_id: piece.encode() for piece, token_id in piece_to_id.items()}
    id_to_bytes |= {token_id: bytes([byte]) for byte, token_id in enumerate(byte_ids)}
    return {
        "characters": {
            ord(piece): token_id
            for piece, token_id in piece_to_id.items()
            if len(piece) == 1
        },
        "bytes": np.array(byte_ids, np.int32),
        "neighbours": pack_pair(
            *np.array(sorted(adjacent_pairs), np.int32).reshape(-1, 2).T
        ),
        "pairs": pack_pair(left_ids, right_ids),
        "ranks": np.unique(
            np.negative(model.get_score(merged_ids.tolist())), return_inverse=True
        )[1],
        "pieces": merged_ids,
        "spellings": pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(vocab_size)],
            pa.binary(),
        ),
    }


def encode(
    docs: DataFrame,
    vocabulary: SentencePieceVocabulary,
    dropout: float = DROPOUT,
    seed: int = 0,
) -> DataFrame:
    """Encode `text` into a `token_ids` column, skipping each candidate merge with probability `dropout`.

    Dropout is determined by the seed, the document's id and text, and the merge's position and
    piece. Retries and duplicate rows therefore give identical results, while a different seed gives a
    different segmentation. Without dropout the ids match SentencePiece's, except that a literal U+2581,
    which SentencePiece would turn into a space, uses byte fallback like any unknown character.

    Null text gives null ids and empty text an empty array; malformed UTF-8 becomes U+FFFD. A null `doc_id`
    is treated like any other id. An existing `token_ids` column is overwritten.
    """
    ids = _apply_document_udf(_Encoder(vocabulary, dropout), "array<int>", seed)
    return docs.withColumn("token_ids", when(isnotnull("text"), ids))


def encode_and_verify(
    docs: DataFrame,
    vocabulary: SentencePieceVocabulary,
    dropout: float = DROPOUT,
    seed: int = 0,
) -> DataFrame:
    """Like `encode`, but also add `n_tokens` and a `lossless` round-trip flag, all in a single Python UDF call."""
    encoder = _Encoder(vocabulary, dropout)

    def round_trip(texts: pa.Array, keys: pa.Array) -> pa.Array:
        ids = encoder(texts, keys)
        return batches.make_struct_array(ids=ids, decoded=_decode_ids(vocabulary, ids))

    result = _apply_document_udf(
        round_trip, "struct<ids: array<int>, decoded: binary>", seed
    )
    packed_rows = docs.select(struct("*").alias("row"), result.alias("result"))
    text = col("row.text")
    output_columns = {
        "token_ids": when(isnotnull(text), col("result.ids")),
        "n_tokens": size("result.ids").cast("long"),
        "lossless": col("result.decoded") == to_utf8_bytes("row.text"),
    }
    return unpack_rows(packed_rows, output_columns)


def decode(token_ids: Column | str, vocabulary: SentencePieceVocabulary) -> Column:
    """Decode any segmentation back to text. Null input gives null; control, null and out-of-vocabulary ids are skipped."""

    def decode_batch(ids: pa.Array) -> pa.Array:
        return _decode_ids(vocabulary, ids)

    limit_arrow_batch_size(SparkSession.active())
    return arrow_udf(decode_batch, "binary")(token_ids).cast("string")


def _apply_document_udf(
    func: Callable[[pa.Array, pa.Array], pa.Array], return_type: str, seed: int
) -> Column:
    key = xxhash64(lit(seed), col("doc_id").cast("long"), "text")
    return apply_text_udf(
        func, return_type, to_valid_unicode(), key, slice_bytes=_SLICE_BYTES
    )


def _decode_ids(vocabulary: SentencePieceVocabulary, ids: pa.Array) -> pa.Array:
    text = batches.spell(vocabulary["spellings"], ids)
    unprefixed = pc.binary_replace_slice(text, 0, len(vocabulary.prefix), b"")
    return pc.if_else(pc.starts_with(text, vocabulary.prefix), unprefixed, text)


class _Encoder:
    """Encodes batches of texts, using lookup tables built once per task."""

    def __init__(self, vocabulary: SentencePieceVocabulary, dropout: float):
        if not 0 <= dropout <= 1:
            raise ValueError("dropout must be between 0 and 1")
        self._vocabulary = vocabulary
        self._dropout = dropout
        self._unknown = vocabulary.size

    @cached_property
    def _merger(self) -> BpeMerger:
        return BpeMerger(
            *(self._vocabulary[name] for name in ("pairs", "ranks", "pieces")),
            self._dropout,
        )

    @cached_property
    def _neighbours(self) -> pd.Index:
        return pd.Index(self._vocabulary["neighbours"])

    @cached_property
    def _symbol_of(self) -> np.ndarray:
        symbols = np.full(_NUM_CODE_POINTS, self._unknown, np.int32)
        code_point_to_id = self._vocabulary["characters"]
        symbols[list(code_point_to_id)] = list(code_point_to_id.values())
        return symbols

    def __call__(self, texts: pa.Array, text_keys: pa.Array) -> pa.Array:
        prefixed = [
            text and self._vocabulary.prefix + text for text in texts.to_pylist()
        ]
        lengths = np.array([len(text) for text in prefixed])
        offsets = batches.sizes_to_offsets(lengths)
        code_points = np.frombuffer("".join(prefixed).encode("utf-32-le"), "<u4")
        symbols = self._symbol_of[code_points]

        # Split into runs at text boundaries and between characters that are never adjacent in any piece.
        is_run_start = np.ones(len(symbols) + 1, bool)
        is_run_start[1:-1] = (
            self._neighbours.get_indexer(pack_pair(symbols[:-1], symbols[1:])) < 0
        )
        is_run_start[offsets] = True
        keys = batches.expand_ranges(text_keys.to_numpy(), lengths).view(np.uint64)
        merged = self._merger.merge(symbols, keys, np.flatnonzero(is_run_start))

        starts = np.flatnonzero(merged != DELETED)
        ids, sizes = self._with_byte_fallback(merged[starts], code_points[starts])
        return batches.make_list_array(
            batches.sizes_to_offsets(sizes)[np.searchsorted(starts, offsets)], ids
        )

    def _with_byte_fallback(
        self, pieces: np.ndarray, code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand unknown characters into UTF-8 byte tokens, returning the ids and the number of ids per input piece."""
        is_unknown = pieces == self._unknown
        sizes = np.ones(len(pieces), np.int64)
        sizes[is_unknown] += np.searchsorted(
            [0x80, 0x800, 0x10000], code_points[is_unknown], side="right"
        )
        utf8_bytes = code_points[is_unknown].tobytes().decode("utf-32-le").encode()
        ids = np.repeat(pieces, sizes)
        ids[ids == self._unknown] = self._vocabulary["bytes"][
            np.frombuffer(utf8_bytes, np.uint8)
        ]
        return ids, sizes
