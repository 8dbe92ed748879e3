import random

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.batches import sizes_to_offsets
from tallyhouse.llm.byte_pairs import get_tokenizer_path
from tallyhouse.llm.hashing import mix64
from tallyhouse.llm.merge_dropout import DELETED, BpeMerger, pack_pair
from tallyhouse.llm.sentence_pieces import (
    DEFAULT_FILE,
    SentencePieceVocabulary,
    decode,
    encode,
    encode_and_verify,
)
from tests.comparison import assert_rows
from tests.llm import corpus

PIECES = ["a", "b", "ab", "aa", "aab", "ba", "abab", "bb", "aaaa", "aba"]
MERGES = [
    (a, b, PIECES.index(x + y))
    for a, x in enumerate(PIECES)
    for b, y in enumerate(PIECES)
    if x + y in PIECES
]


@pytest.fixture(scope="module")
def vocabulary(spark):
    return SentencePieceVocabulary(spark)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    texts = [
        "  Two  spaces,\ttabs\r\n<s> </s> <0x41> ﬁ ",
        " " * 200,
        "a" * 5000,
        "the" * 40,
        corpus.generate_text(rng, 300),
    ]
    return [*enumerate(texts), *corpus.generate_edge_case_documents(rng)]


def reference_bpe_merge(text, base_key, dropout):
    """Repeatedly merge the highest-priority pair not skipped by hash-based dropout, taking the leftmost on ties."""
    tokens = list(text)
    while True:
        candidates = []
        for i in range(1, len(tokens)):
            if (piece := tokens[i - 1] + tokens[i]) in PIECES:
                key = (base_key + len("".join(tokens[:i]))) ^ PIECES.index(piece) << 32
                if mix64(np.array([key], np.uint64))[0] >> 32 >= round(dropout * 2**32):
                    candidates.append((PIECES.index(piece), i))
        if not candidates:
            return tokens
        i = min(candidates)[1]
        tokens[i - 1 : i + 1] = [tokens[i - 1] + tokens[i]]


@settings(deadline=None, database=None, max_examples=60)
@given(
    st.lists(st.text("ab", min_size=1) | st.text("ab", min_size=65), max_size=4),
    st.sampled_from([0, 0.3, 1]),
)
def test_short_and_long_runs_match_reference_merge_order(runs, dropout):
    left_ids, right_ids, piece_ids = np.array(MERGES).T
    symbols = np.array([PIECES.index(char) for char in "".join(runs)], np.int32)
    offsets = sizes_to_offsets([len(run) for run in runs])
    merger = BpeMerger(pack_pair(left_ids, right_ids), piece_ids, piece_ids, dropout)
    merged = merger.merge(symbols, np.arange(len(symbols), dtype=np.uint64), offsets)
    expected = [
        piece
        for run, start in zip(runs, offsets.tolist())
        for piece in reference_bpe_merge(run, start, dropout)
    ]
    assert [PIECES[piece_id] for piece_id in merged[merged != DELETED]] == expected


def test_token_ids_match_sentencepiece_without_dropout(spark, vocabulary, rows):
    model = sentencepiece.SentencePieceProcessor(
        model_file=get_tokenizer_path(DEFAULT_FILE)
    )
    rows_without_space_marker = [
        (doc_id, text and text.replace("▁", "")) for doc_id, text in rows
    ]
    for row in encode(
        corpus.table(spark, rows_without_space_marker), vocabulary, dropout=0
    ).collect():
        assert row.token_ids == (None if row.text is None else model.encode(row.text))


@pytest.mark.parametrize("dropout", [0.1, 1])
def test_every_segmentation_decodes_to_original_text(spark, vocabulary, rows, dropout):
    encoded = encode(
        corpus.add_conflicting_columns(corpus.table(spark, rows)), vocabulary, dropout
    )
    decoded = encoded.withColumn("decoded", decode("token_ids", vocabulary)).collect()
    assert len(decoded) == len(rows) and all(row.decoded == row.text for row in decoded)
    corpus.assert_conflicting_columns_preserved(decoded)


def test_segmentations_vary_by_seed_and_document_but_not_by_partitioning(
    spark, vocabulary
):
    docs = corpus.table(
        spark,
        [
            (doc_id, "Every merge is considered separately. " * 20)
            for doc_id in range(6)
        ],
    )

    def collect_token_ids(df, **kwargs):
        return [
            tuple(row.token_ids)
            for row in sorted(encode(df, vocabulary, **kwargs).collect())
        ]

    baseline = collect_token_ids(docs)
    assert baseline == collect_token_ids(docs.repartition(5))
    assert len({*baseline, *collect_token_ids(docs, seed=1)}) == 12
    assert (
        len(collect_token_ids(docs, dropout=0)[0])
        < len(baseline[0])
        < len(collect_token_ids(docs, dropout=0.5)[0])
    )


def test_decode_skips_special_and_invalid_ids_and_encode_handles_empty_input(
    spark, vocabulary
):
    ids_df = corpus.table(spark, [([1, None, 272, -1, 99_999, 2],)], "ids array<int>")
    assert ids_df.select(decode("ids", vocabulary)).first()[0] == "the"
    assert encode(corpus.table(spark, []), vocabulary).collect() == []


def test_encode_and_verify_returns_same_ids_as_encode(spark, vocabulary, rows):
    docs = corpus.table(spark, rows)
    expected = [
        (*row, len(row.token_ids or []), True)
        for row in encode(docs, vocabulary).collect()
    ]
    assert_rows(encode_and_verify(docs, vocabulary), expected)
