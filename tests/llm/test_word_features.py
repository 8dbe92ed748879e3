import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.word_features import (
    BIAS_FEATURES,
    FeatureVocabulary,
    features,
    g_statistic,
    select_informative_features,
)
from tests.llm import corpus


def reference_word_features(text):
    words = re.findall(rb"[0-9a-z\x80-\xFF]+", text.lower().encode())
    stems = [
        ("stem", word[:length])
        for word in words
        for length in range(4, min(len(word), 8) + 1)
    ]
    pairs = [
        ("pair", gap > 1, *pair)
        for gap in (1, 2, 3)
        for pair in zip(words, words[gap:])
    ]
    biases = [
        ("bias", min_words) for min_words in (0, 64, 128) if len(words) >= min_words
    ]
    return Counter([*biases, *words, *stems, *pairs])


def test_hashed_feature_counts_match_unhashed_reference(spark):
    rng = random.Random(17)
    texts = [
        "",
        "one",
        "É é, ÉÉÉÉÉ éééée",
        *(corpus.generate_text(rng, 80) for _ in range(5)),
    ]
    vocabulary = FeatureVocabulary(spark, np.unique(features(pa.array(texts))[1]))
    doc_indices, feature_indices, counts = vocabulary.counts(pa.array(texts))
    count_matrix = np.zeros((vocabulary.size, len(texts)), int)
    count_matrix[feature_indices, doc_indices] = counts
    reference_counts = [reference_word_features(text) for text in texts]
    assert sorted(count_matrix.tolist()) == sorted(
        [doc_counts[feature] for doc_counts in reference_counts]
        for feature in set().union(*reference_counts)
    )


def test_g_statistic_for_independent_and_perfectly_associated_counts():
    contingency_tables = np.array([[[2, 4], [3, 6]], [[5, 0], [0, 5]]]).transpose(
        1, 2, 0
    )
    assert g_statistic(contingency_tables) == pytest.approx([0, 20 * math.log(2)])


def test_selects_only_features_predictive_of_positive_class(spark):
    rows = (
        [("bad", 1)] * 20
        + [("odd", 1)] * 2
        + [("the", 1), ("the", 1), ("the", 0), ("ok", 0)] * 100
    )
    examples_df = corpus.table(spark, rows, "text string, label int")
    selected_features = select_informative_features(
        examples_df, max_features=100, min_lift=4, min_evidence=8
    )
    assert selected_features.tolist() == sorted(
        {*BIAS_FEATURES, *features(pa.array(["bad"]))[1]}
    )
