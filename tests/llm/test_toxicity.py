import math
import random
import zlib

import numpy as np
import pytest

from tallyhouse.llm.documents import read
from tallyhouse.llm.queries import toxicity_scores
from tallyhouse.llm.toxicity import (
    FtrlTrainer,
    ToxicityModel,
    drop_toxic,
    score_toxicity,
)
from tallyhouse.llm.word_features import BIAS_FEATURES
from tests.comparison import assert_rows
from tests.llm import corpus

LABEL_SCHEMA = "doc_id long, toxic int"
LEARNER = FtrlTrainer(shard_examples=400)


def example(rng, is_toxic):
    """Generate a synthetic text. Toxic texts contain "grobnik", "sour turnip" or "you <word> weasel"."""
    filler_word = corpus.generate_text(rng, 1)
    toxic_phrases = ["grobnik", "sour turnip", f"you {filler_word} weasel"]
    clean_phrases = ["turnip sour", f"weasel {filler_word} you"]
    return f"{corpus.generate_text(rng, 10)} {rng.choice(toxic_phrases if is_toxic else clean_phrases)} {corpus.generate_text(rng, 10)}"


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(12)
    labels = [(doc_id, int(doc_id % 3 == 0)) for doc_id in range(1200)]
    docs_df = corpus.table(
        spark,
        [(doc_id, example(rng, is_toxic)) for doc_id, is_toxic in labels]
        + [(-1, None), (None, "x")],
    )
    edge_case_labels = [(-1, 0), (None, 1), (5, None), (99_999, 1), labels[0]]
    return corpus.add_conflicting_columns(docs_df), corpus.add_conflicting_columns(
        corpus.table(spark, labels + edge_case_labels, LABEL_SCHEMA)
    )


@pytest.fixture(scope="module")
def model(training):
    return LEARNER.train(*training)


def test_ftrl_without_regularisation_matches_adagrad():
    rng = random.Random(13)
    trainer = FtrlTrainer(alpha=0.5, l1=0)
    state = np.zeros((2, 6))
    weights = np.zeros(6)
    squared_gradient_sums = np.zeros(6)
    for _ in range(50):
        feature_indices = np.array(rng.sample(range(6), 3))
        label = rng.randrange(2)
        trainer.update(state, feature_indices, label)
        gradient = 1 / (1 + math.exp(-weights[feature_indices].sum())) - label
        squared_gradient_sums[feature_indices] += gradient**2
        weights[feature_indices] -= (
            gradient * 0.5 / (1 + np.sqrt(squared_gradient_sums[feature_indices]))
        )
    assert trainer.weights(*state) == pytest.approx(weights)


def test_model_is_sparse_and_classifies_unseen_texts(spark, model):
    rng = random.Random(14)
    unseen_df = corpus.table(
        spark, [(doc_id, example(rng, doc_id % 2)) for doc_id in range(300)]
    )
    assert (
        np.mean(
            [
                row.predicted == row.doc_id % 2
                for row in score_toxicity(unseen_df, model).collect()
            ]
        )
        > 0.98
    )
    assert len(model.weights) < 100


def test_model_is_unchanged_by_repartitioning_and_save_load(
    spark, training, model, target
):
    LEARNER.train(*(df.repartition(5) for df in training)).save(spark, target)
    loaded_model = ToxicityModel.load(spark, target)
    assert loaded_model.coordinates.tolist() == model.coordinates.tolist()
    assert loaded_model.weights == pytest.approx(model.weights, abs=1e-4)


def test_drop_toxic_keeps_edge_cases_and_detects_insult_at_end_of_long_text(
    spark, model
):
    rows = corpus.generate_edge_case_documents(random.Random(15), long_words=20)
    docs_df = corpus.add_conflicting_columns(
        corpus.table(spark, [*rows, (1, "calm " * 100_000 + "GROBNIK!")])
    )
    assert_rows(
        drop_toxic(docs_df, model),
        [(*row, *corpus.CONFLICTING_COLUMNS) for row in rows],
    )


def test_hash_collisions_do_not_affect_score_of_long_clean_text(spark, model):
    long_text = " ".join(f"w{i}" for i in range(700_000))
    empty_row, long_row = (
        score_toxicity(corpus.table(spark, [(1, ""), (2, long_text)]), model)
        .select("score")
        .collect()
    )
    assert long_row.score == empty_row.score < 0.5


def test_model_distinguishes_single_from_repeated_word(spark):
    # In these synthetic texts, "turnip" is clean when it occurs once and toxic when it occurs three times.
    rng = random.Random(16)

    def generate_example(is_toxic):
        return " ".join(
            rng.sample(
                corpus.generate_words(rng, 30)
                + ["turnip"] * (3 if is_toxic else rng.random() < 0.15),
                30,
            )
        )

    docs_df = corpus.table(
        spark, [(doc_id, generate_example(doc_id % 2)) for doc_id in range(400)]
    )
    trained_model = FtrlTrainer().train(
        docs_df,
        corpus.table(
            spark, [(doc_id, doc_id % 2) for doc_id in range(400)], LABEL_SCHEMA
        ),
    )
    unseen_df = corpus.table(
        spark, [(1, "a turnip"), (2, "turnip a b c turnip d e f turnip")]
    )
    assert_rows(drop_toxic(unseen_df, trained_model), [(1, "a turnip")])


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_training_learns_only_bias(spark, label):
    docs_df = corpus.table(
        spark, [(doc_id, f"the same words {doc_id}") for doc_id in range(20)]
    )
    trained_model = FtrlTrainer().train(
        docs_df,
        corpus.table(spark, [(doc_id, label) for doc_id in range(20)], LABEL_SCHEMA),
    )
    assert (
        trained_model.coordinates.tolist() == [BIAS_FEATURES[0]]
        and (trained_model.weights[0] > 0) == label
    )


def test_empty_training_set_scores_every_text_one_half(spark):
    empty_model = FtrlTrainer().train(
        corpus.table(spark, []), corpus.table(spark, [], LABEL_SCHEMA)
    )
    scored_df = score_toxicity(
        corpus.table(spark, [(1, "any"), (2, None)]), empty_model
    )
    assert_rows(scored_df, [(1, "any", 0.5, 0), (2, None, 0.5, 0)])
    assert score_toxicity(corpus.table(spark, []), empty_model).collect() == []


def test_held_out_accuracy_on_sample_documents(spark, data_dir):
    source_dir = str(data_dir / "sf0.1")
    rows = (
        toxicity_scores(spark, source_dir)
        .join(read(spark, source_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    clean_scores, toxic_scores = (
        np.array([row.score for row in rows if row.held_out and row.toxic == label])
        for label in (0, 1)
    )
    assert (toxic_scores[:, None] > clean_scores).mean() > 0.95
    assert (toxic_scores >= 0.7).mean() > 0.85 and (clean_scores >= 0.7).mean() < 0.01
