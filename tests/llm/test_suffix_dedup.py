import hashlib
import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.bucket_refinement import build_suffix_array
from tallyhouse.llm.queries import repeated_byte_removal
from tallyhouse.llm.suffix_dedup import remove_repeated_bytes
from tests.comparison import assert_rows
from tests.llm import corpus


def reference_suffix_dedup(rows, min_length):
    """Return the retained bytes and removed spans for each document."""
    seen, results = set(), {}
    for row in corpus.deduplicate_and_sort_documents(rows):
        text = (row[1] or "").encode()
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - min_length + 1):
            if (window := text[start : start + min_length]) in seen:
                duplicate_mask[start : start + min_length] = b"x" * min_length
            seen.add(window)
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        results[row] = kept_bytes, [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ]
    return results


def assert_matches_reference(spark, rows, min_length, **options):
    actual = remove_repeated_bytes(
        corpus.add_conflicting_columns(corpus.table(spark, rows)), min_length, **options
    ).collect()
    expected = reference_suffix_dedup(rows, min_length)
    assert len(actual) == len(rows)
    for row in actual:
        assert (row.kept, list(map(tuple, row.removed))) == expected[
            row.doc_id, row.text
        ], row.doc_id
    corpus.assert_conflicting_columns_preserved(actual)


@settings(deadline=None, database=None)
@given(
    st.text("ab", max_size=12),
    st.integers(1, 9),
    st.text("abé", max_size=30),
    st.integers(1, 40),
)
def test_build_suffix_array_sorts_and_buckets_suffixes(pattern, repeats, tail, depth):
    text = (pattern * repeats + tail).encode()
    suffixes, buckets = build_suffix_array(np.frombuffer(text, np.uint8), depth)
    prefixes = [text[start : start + depth] for start in range(len(text))]
    assert [prefixes[start] for start in suffixes] == sorted(prefixes)
    assert buckets.tolist() == [
        sum(other <= prefix for other in prefixes) for prefix in prefixes
    ]


def test_handles_duplicates_shared_passages_overlaps_and_edge_cases(spark):
    rng = random.Random(1)
    original = corpus.generate_text(rng, 300)
    passage = corpus.generate_text(rng, 40)
    letters = "".join(rng.choices("abcdefgh", k=100))
    texts = [
        original,
        original,
        corpus.replace_random_words(rng, original, 4),
        "a" * 100,
        "a" * 101,
        "xy" * 400,
        "\x00" * 250,
    ]
    texts += [letters[:50], letters[50:], letters, letters[:99] + "!", "?" + letters]
    texts += [
        f"{corpus.generate_text(rng, 20)} {passage} {corpus.generate_text(rng, 20)}"
        for _ in range(30)
    ]
    assert_matches_reference(
        spark,
        [*enumerate(texts), *corpus.generate_edge_case_documents(rng)],
        100,
        max_route_pieces=3,
    )


@pytest.mark.parametrize("length, max_route_pieces", [(1, 1000), (13, 1000), (27, 2)])
def test_handles_binary_alphabet_with_frequent_anchors(spark, length, max_route_pieces):
    rng = random.Random(length)
    texts = [
        "".join(rng.choices("ab", [5, 1], k=rng.randrange(200))) for _ in range(40)
    ]
    assert_matches_reference(
        spark, list(enumerate(texts)), length, max_route_pieces=max_route_pieces
    )


def test_deduplicates_large_repetitive_documents(spark):
    docs_df = corpus.table(spark, [(1, "a" * 2_000_000), (2, "word " * 400_000)])
    assert_rows(
        remove_repeated_bytes(docs_df).select("doc_id", "kept"),
        [(1, b"a"), (2, b"word ")],
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(corpus.table(spark, [])).collect() == []


def test_report_matches_reference_on_sample_documents(spark, data_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(data_dir / "sf0.001/documents.parquet").to_pylist()
    ]
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, text), (kept_bytes, spans) in reference_suffix_dedup(
            rows, 100
        ).items()
    ]
    assert_rows(repeated_byte_removal(spark, str(data_dir / "sf0.001")), expected)
