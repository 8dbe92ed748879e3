import random
from collections import Counter

import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tallyhouse.llm.byte_pairs import BytePairVocabulary, get_tokenizer_path
from tallyhouse.llm.token_counts import (
    ATTRIBUTION_RULES,
    count_field_tokens,
    count_line_tokens,
    count_tokens,
)
from tests.llm import corpus

SECTIONED_DOCUMENT_SCHEMA = "doc_id long, text string, sections array<struct<name: string, start: int, end: int>>"


@pytest.fixture(scope="module")
def vocabulary(spark):
    return BytePairVocabulary(spark)


@pytest.fixture(scope="module")
def token_spans():
    """Return a function that computes token character offsets using an independent tokenizer with the same vocabulary."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.post_processor, tokenizer.encode_special_tokens = None, True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).offsets


def reference_token_counts(spans, sections, rule):
    token_counts = Counter()
    crossing_counts = Counter()
    for start, end in spans:
        overlaps = {
            name: size
            for name, section_start, section_end in sections
            if (size := min(end, section_end) - max(start, section_start)) > 0
        }
        crossing_counts.update(
            name for name, size in overlaps.items() if size < end - start
        )
        if not overlaps:
            token_counts[None] += 1
        elif rule == "proportional":
            token_counts.update(
                {name: size / sum(overlaps.values()) for name, size in overlaps.items()}
            )
        else:
            token_counts[
                (
                    next(iter(overlaps))
                    if rule == "first"
                    else max(overlaps, key=overlaps.get)
                )
            ] += 1
    return token_counts, crossing_counts


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_section_counts_follow_attribution_rule(spark, vocabulary, token_spans, rule):
    rng, rows = random.Random(9), []
    for doc_id in range(30):
        text = f"The understanding of 日本語 \U0001f600 <|endoftext|> it's  {corpus.generate_text(rng, 8)}"
        boundaries = sorted(rng.choices(range(len(text) + 1), k=25))
        rows.append(
            (
                doc_id,
                text,
                [
                    (str(i), *boundaries[i : i + 2])
                    for i in range(24)
                    if rng.random() < 0.8
                ],
            )
        )
    for row in count_tokens(
        corpus.table(spark, rows, SECTIONED_DOCUMENT_SCHEMA),
        vocabulary,
        col("sections"),
        rule,
    ).collect():
        spans, sections = token_spans(row.text), rows[row.doc_id][2]
        token_counts, crossing_counts = reference_token_counts(spans, sections, rule)
        assert (row.n_tokens, row.n_unattributed) == (len(spans), token_counts[None])
        expected = [
            (name, *span, pytest.approx(token_counts[name]), crossing_counts[name])
            for name, *span in sections
        ]
        assert list(map(tuple, row.sections)) == expected


def test_clips_out_of_bounds_and_overlapping_sections(spark, vocabulary):
    sections = [("late", 4, 99), ("open", None, 7), ("backwards", 12, 2)]
    rows = [
        (1, "one two three", sections),
        (2, "one two", None),
        (3, None, sections[:1]),
    ]
    rows += [(4, "one", [("all", -3, None)])]
    actual = count_tokens(
        corpus.table(spark, rows, SECTIONED_DOCUMENT_SCHEMA),
        vocabulary,
        col("sections"),
    ).collect()
    assert [
        (row.n_unattributed, [section[:4] for section in row.sections])
        for row in sorted(actual)
    ] == [
        (0, [("open", 0, 7, 2), ("late", 7, 13, 1), ("backwards", 13, 13, 0)]),
        (2, []),
        (0, [("late", 0, 0, 0)]),
        (0, [("all", 0, 3, 1)]),
    ]


def test_token_spanning_two_fields_is_counted_once(spark, vocabulary):
    df = corpus.table(
        spark, [("the under", "standing"), (None, "word")], "title string, body string"
    )
    actual = count_field_tokens(
        df, vocabulary, ["title", "body"], separator=""
    ).collect()
    assert sorted(
        (row.n_tokens, [section.n_tokens for section in row.sections]) for row in actual
    ) == [
        (1, [0, 1]),
        (2, [1, 1]),
    ]


def test_line_counts_sum_to_document_total_for_edge_cases(
    spark, vocabulary, token_spans
):
    rows = [
        (1, "first\n\nthird é\n"),
        *corpus.generate_edge_case_documents(random.Random(10)),
    ]
    actual = count_line_tokens(
        corpus.add_conflicting_columns(corpus.table(spark, rows)), vocabulary
    ).collect()
    assert len(actual) == len(rows)
    for row in actual:
        text = row.text or ""
        assert (
            row.n_tokens
            == len(token_spans(text))
            == sum(section.n_tokens for section in row.sections)
        )
        assert [
            text[section.start : section.end].removesuffix("\n")
            for section in row.sections
        ] == text.split("\n")
    corpus.assert_conflicting_columns_preserved(actual)


def test_handles_long_whitespace_run_and_empty_input(spark, vocabulary):
    whitespace_df = corpus.table(spark, [(1, " " * 1_200_000 + "x")])
    assert count_line_tokens(whitespace_df, vocabulary).first().n_tokens == 1_200_000
    assert count_line_tokens(corpus.table(spark, []), vocabulary).collect() == []
