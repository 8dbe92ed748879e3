import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import batches
from tallyhouse.llm.hashing import (
    ALPHANUMERIC,
    NON_SPACE,
    TokenizedWords,
    select_minimizers,
)

TEXTS_STRATEGY = st.lists(st.text("aAb1 \n\x00.é", max_size=25), min_size=1, max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY, st.integers(1, 7), st.booleans())
def test_ngram_hashes_are_equal_iff_words_are_equal(
    texts, ngram_size, split_on_whitespace
):
    alphabet, pattern = (
        (NON_SPACE, rb"\S+")
        if split_on_whitespace
        else (ALPHANUMERIC, rb"[0-9a-z\x80-\xff]+")
    )
    words = TokenizedWords(pa.array(["skipped", *texts])[1:], alphabet)
    expected_tokens = [re.findall(pattern, text.encode().lower()) for text in texts]
    assert words.spell(0, len(words.hashes)) == sum(expected_tokens, [])

    ngrams = [
        tuple(tokens[i : i + ngram_size])
        for tokens in expected_tokens
        for i in range(len(tokens) - ngram_size + 1)
    ]
    hashes = words.grams(ngram_size)[1].tolist()
    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )
    assert hashes == [
        value
        for text in texts
        for value in TokenizedWords(pa.array([text]), alphabet).grams(ngram_size)[1]
    ]


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY, st.integers(1, 3), st.integers(3, 6))
def test_each_window_selects_same_minimizer_in_isolation(
    texts, ngram_size, window_size
):
    data, offsets = batches.byte_view(pa.array(texts))
    symbols = data.astype(np.uint64)
    minimizers = select_minimizers(symbols, offsets, ngram_size, window_size)
    assert minimizers.windows.sum() == sum(
        max(len(text.encode()) - window_size + 1, 0) for text in texts
    )
    for _, position, hash_value, first_window, num_windows in zip(*minimizers):
        for start in range(first_window, first_window + num_windows):
            isolated = select_minimizers(
                symbols[start : start + window_size],
                np.array([0, window_size]),
                ngram_size,
                window_size,
            )
            assert (isolated.positions[0], isolated.hashes[0]) == (
                position - start,
                hash_value,
            )


def test_slices_respect_size_limit_except_for_oversized_items():
    slices = batches.iter_slices(batches.sizes_to_offsets([3, 3, 20, 0, 5, 6]), 10)
    assert [(s.start, s.stop) for s in slices] == [(0, 2), (2, 3), (3, 5), (5, 6)]
