import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from tallyhouse.llm.documents import read
from tallyhouse.llm.importance import (
    NUM_BUCKETS,
    ImportanceModel,
    count_features,
    select_target_documents,
    resample,
)
from tallyhouse.llm.queries import importance_sample
from tests.llm import corpus


def features(text):
    words = text.lower().split()
    return words + list(pairwise(words))


def test_weights_match_likelihood_ratios_of_unhashed_models(spark):
    rng = random.Random(16)
    texts = [
        " ".join(rng.choices(["a", "B", "b", "c."], [doc_id + 1, 2, 2, 9], k=4000))
        for doc_id in range(20)
    ]
    raw_counts, target_counts = (
        Counter(feature for text in subset for feature in features(text))
        for subset in (texts, texts[15:])
    )
    log_ratio = {}
    for feature, count in raw_counts.items():
        raw_prob = (count + 1) / (raw_counts.total() + NUM_BUCKETS)
        log_ratio[feature] = math.log(
            (target_counts[feature] + NUM_BUCKETS * raw_prob)
            / (target_counts.total() + NUM_BUCKETS)
            / raw_prob
        )

    docs = corpus.table(spark, enumerate(texts))
    sample = resample(
        docs, ImportanceModel.fit(docs.where("doc_id >= 15"), docs), size=5
    ).collect()
    for row in sample:
        assert row.log_weight == pytest.approx(
            sum(map(log_ratio.get, features(texts[row.doc_id])))
        )
    sorted_rows = sorted(sample, key=lambda row: -row.sample_key)
    assert [(row.rank, row.selected) for row in sorted_rows] == [
        (rank, rank <= 5) for rank in range(1, 21)
    ]


def test_sampling_is_proportional_to_weight_and_deterministic_per_seed(spark):
    docs = corpus.table(
        spark, [(doc_id, ("light", "heavy")[doc_id % 2]) for doc_id in range(20_000)]
    )
    model = ImportanceModel(
        math.log(3) * count_features(corpus.table(spark, [(0, "heavy")]))
    )

    def sample_doc_ids(df, seed):
        return {
            row.doc_id
            for row in resample(df, model, 800, seed).where("selected").collect()
        }

    sample = sample_doc_ids(docs, 0)
    assert len(sample) == 800 and np.mean(
        [doc_id % 2 for doc_id in sample]
    ) == pytest.approx(0.75, abs=0.05)
    assert sample_doc_ids(docs.repartition(5), 0) == sample != sample_doc_ids(docs, 1)


def test_handles_edge_case_rows_and_empty_target(spark):
    rows = corpus.generate_edge_case_documents(random.Random(17))
    docs = corpus.add_conflicting_columns(corpus.table(spark, rows))
    sample = resample(
        docs, ImportanceModel.fit(docs.limit(0), docs), size=100
    ).collect()
    assert sorted(row.rank for row in sample) == list(range(1, len(rows) + 1))
    assert {row.doc_id for row in sample if not row.selected} == {-5, -4, -3}
    assert [row.log_weight for row in sample] == pytest.approx([0] * len(rows))


def test_target_size_is_capped_and_empty_input_returns_no_rows(spark):
    docs = corpus.table(spark, [(doc_id, "word") for doc_id in range(50)])
    empty_df = corpus.table(spark, [])
    assert select_target_documents(docs, docs.union(docs), max_documents=7).count() == 7
    assert (
        resample(empty_df, ImportanceModel.fit(empty_df, empty_df), size=3).collect()
        == []
    )


def test_sample_agrees_with_held_out_labels(spark, data_dir, tmp_path):
    labels = read(spark, str(data_dir / "sf0.1"), "labels")
    labels.where("doc_id % 3 > 0").write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(data_dir / "sf0.1/documents.parquet")
    held_out = (
        importance_sample(spark, str(tmp_path))
        .join(labels.where("doc_id % 3 = 0"), "doc_id")
        .collect()
    )
    bad_selection_rate, good_selection_rate = (
        np.mean([row.selected for row in held_out if row.quality == label])
        for label in (0, 1)
    )
    assert good_selection_rate > 0.93 and bad_selection_rate < 0.35
