import hashlib
import random
import re
from collections import defaultdict

import pytest

from tallyhouse.llm.decontamination import drop_contaminated, find_contamination
from tallyhouse.llm.queries import benchmark_overlap
from tests.comparison import assert_rows, get_final_plan
from tests.llm import corpus

ITEM_SCHEMA = "item_id long, text string"


def split(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_decontaminate(rows, items):
    ngram_index = defaultdict(set)
    for item_id, words in ((item_id, split(text)) for item_id, text in items):
        for i in range(max(len(words) - 12, 1) if words else 0):
            ngram_index[tuple(words[i : i + 13])].add(item_id)
    for doc_id, words in ((doc_id, split(text)) for doc_id, text in rows):
        hit_positions, item_ids = set(), set()
        for length in set(map(len, ngram_index)):
            for i in range(len(words) - length + 1):
                if (ngram := tuple(words[i : i + length])) in ngram_index:
                    hit_positions.update(range(i, i + length))
                    item_ids |= ngram_index[ngram] - {None}
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        yield doc_id, len(words), len(hit_positions), len(item_ids), digest, len(
            hit_positions
        ) > 0 and 20 * len(hit_positions) >= len(words)


def planted():
    rng = random.Random(4)
    item_words = corpus.generate_words(rng, 40)
    items = [
        (2, " ".join(item_words)),
        (10, " ".join(item_words[:20])),
        (10, " ".join(item_words[:20])),
        (3, "Short QUIZ item"),
    ]
    items += [(4, "zzz"), (5, None), (6, " ?! "), (None, "an item without an id")]
    texts = [
        " ".join(item_words[:12]),
        ", ".join(item_words[5:18]).replace("a", "A"),
        " ".join(item_words[:13] + ["x"] * 247),
        " ".join(item_words[:13] + ["x"] * 248),
        " ".join(item_words[:15] + ["x"] + item_words[16:]),
        "a short-quiz_item, short quiz. zzz zzzz",
        "An item without an id.",
    ]
    return [
        *enumerate(texts),
        (1, texts[1]),
        *corpus.generate_edge_case_documents(rng),
    ], items


def generate_two_word_corpus():
    rng = random.Random(5)
    texts = [
        " ".join(rng.choices("ab", [4, 1], k=size))
        for size in [7, 11, 12, 13, 14, 30, 30, *range(80)]
    ]
    return list(enumerate(texts[7:])), list(enumerate(texts[:7]))


@pytest.mark.parametrize(
    "rows, items",
    [planted(), generate_two_word_corpus(), (planted()[0], [])],
    ids=["planted", "ties", "none"],
)
def test_overlap_matches_brute_force_reference(spark, tmp_path, rows, items):
    corpus.add_conflicting_columns(corpus.table(spark, rows)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    corpus.add_conflicting_columns(
        corpus.table(spark, items, ITEM_SCHEMA)
    ).write.parquet(str(tmp_path / "benchmark.parquet"))
    assert_rows(
        benchmark_overlap(spark, str(tmp_path)), reference_decontaminate(rows, items)
    )


def test_only_contaminated_rows_are_dropped(spark):
    rows, items = planted()
    clean_df = drop_contaminated(
        corpus.add_conflicting_columns(corpus.table(spark, rows)),
        corpus.table(spark, items, ITEM_SCHEMA),
    )
    expected = [
        (*row, *corpus.CONFLICTING_COLUMNS)
        for row, overlap in zip(rows, reference_decontaminate(rows, items))
        if not overlap[-1]
    ]
    assert [row[0] for row in expected[:2]] == [0, 3]
    assert_rows(clean_df, expected)


def test_dropping_few_rows_does_not_shuffle_documents(spark, settings):
    docs = corpus.table(spark, [(doc_id, f"text {doc_id}") for doc_id in range(20_000)])
    with settings({"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        clean_df = drop_contaminated(
            docs, corpus.table(spark, [(1, "text 7")], ITEM_SCHEMA)
        )
        assert (
            "Exchange hashpartitioning" not in get_final_plan(clean_df)
            and clean_df.count() == 19_999
        )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_contamination(
            corpus.table(spark, []), corpus.table(spark, [(1, "a b")], ITEM_SCHEMA)
        ).collect()
        == []
    )
