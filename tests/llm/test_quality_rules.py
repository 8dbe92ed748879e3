import random
import re
from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm.documents import read
from tallyhouse.llm.quality_rules import (
    ABSTAIN,
    BAD,
    GOOD,
    LabelModel,
    drop_low_quality,
    score_quality,
)
from tallyhouse.llm.queries import quality_verdicts
from tests.comparison import assert_rows, get_final_plan
from tests.llm import corpus

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_quality_metrics(doc_id, text):
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    metrics = (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return (
        doc_id,
        *metrics,
        n_repeat_words,
        len(words) < 10 or 100 * n_repeat_words > 20 * len(words),
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(18)
    texts = [
        "".join(rng.choices(["a ", "A ", "b\n", "\n", "#|> ", "é\r\n"], k=size))
        for size in range(0, 200, 5)
    ]
    texts += [f"{corpus.generate_text(rng, 80)}." for _ in range(60)] + [
        "la " * 5,
        "la " * 6,
    ]
    texts += [
        f"a b c d e {' '.join(map(str, range(n_filler_words)))} a b c d e"
        for n_filler_words in (39, 40)
    ]
    return [
        *enumerate(texts),
        *corpus.generate_edge_case_documents(rng),
        (500, "so it goes on " * 10_000),
    ]


def test_metrics_and_base_check_match_reference(spark, rows):
    scored_df = score_quality(corpus.add_conflicting_columns(corpus.table(spark, rows)))
    assert_rows(
        scored_df.select(BASE_COLUMNS),
        [reference_quality_metrics(*row) for row in rows],
    )
    assert all(
        row.kept == (not row.base_failed and row.quality >= 0.5)
        for row in scored_df.collect()
    )


def test_filter_matches_scoring_without_python_udf_or_shuffle(spark, rows):
    docs = corpus.add_conflicting_columns(corpus.table(spark, rows))
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns and not re.search(
        "Python|Arrow|Exchange", get_final_plan(filtered_df)
    )
    assert_rows(
        filtered_df.select("doc_id"),
        score_quality(docs).where("kept").select("doc_id").collect(),
    )


def test_label_model_recovers_accuracies_without_labels_and_downweights_weak_rule():
    rng = random.Random(19)
    accuracies = [0.95, 0.9, 0.8, 0.55]
    pattern_counts = Counter()
    for _ in range(30_000):
        true_label = GOOD if rng.random() < 0.7 else BAD
        votes = (
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies
        )
        pattern_counts[
            tuple(vote if rng.random() < 0.8 else ABSTAIN for vote in votes)
        ] += 1
    model = LabelModel.fit(pattern_counts, 4)
    assert [model.prior, *map(model.accuracy, range(4))] == pytest.approx(
        [0.7, *accuracies], abs=0.02
    )
    assert (
        model.posterior([GOOD, ABSTAIN, ABSTAIN, BAD])
        > 0.9
        > 0.5
        > model.posterior([BAD, ABSTAIN, ABSTAIN, GOOD])
    )


def test_empty_input_returns_no_rows(spark):
    assert score_quality(corpus.table(spark, [])).collect() == []


def test_predictions_agree_with_held_out_labels(spark, data_dir):
    source_dir = str(data_dir / "sf0.01")
    labels = read(spark, source_dir, "labels").withColumnRenamed("quality", "label")
    rows = (
        quality_verdicts(spark, source_dir)
        .where("NOT base_failed")
        .join(labels, "doc_id")
        .collect()
    )
    bad_keep_rate, good_keep_rate = (
        np.mean([row.kept for row in rows if row.label == label]) for label in (0, 1)
    )
    assert good_keep_rate > 0.97 and bad_keep_rate < 0.15
