"""Toxicity classifier: logistic regression over hashed word features, trained with FTRL-Proximal.

Based on McMahan et al., "Ad click prediction: a view from the trenches" (2013). FTRL uses
per-coordinate learning rates, and L1 regularization keeps most weights at exactly zero. The algorithm
is sequential, so each epoch trains on shards of the examples in parallel and then averages their states.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, lit, pmod, xxhash64

from tallyhouse.llm import batches
from tallyhouse.llm.columns import apply_text_udf, to_valid_unicode
from tallyhouse.llm.documents import sample_labels
from tallyhouse.llm.word_features import FeatureVocabulary, select_informative_features
from tallyhouse.storage.scratch import Workspace

THRESHOLD = 0.7
MAX_EXAMPLES = 40_000

# Feature values are counts capped at this limit. Normalizing by length would dilute an insult in a long text.
_SATURATION = 3
_SPARSE_VECTOR_SCHEMA = "array<struct<coordinate: int, value: float>>"


def _vectorize_texts(vocabulary: FeatureVocabulary, texts: pa.Array) -> pa.Array:
    text_indices, coordinates, counts = vocabulary.counts(texts)
    entries = batches.make_struct_array(
        coordinate=coordinates, value=np.minimum(counts, _SATURATION).astype(np.float32)
    )
    return batches.group_into_lists(text_indices, len(texts), entries)


def _score_texts(
    vocabulary: FeatureVocabulary, weights: Broadcast, texts: pa.Array
) -> pa.Array:
    text_indices, coordinates, values = batches.flatten_lists(
        _vectorize_texts(vocabulary, texts), "coordinate", "value"
    )
    return pa.array(
        _sigmoid(
            np.bincount(text_indices, weights.value[coordinates] * values, len(texts))
        )
    )


def _sigmoid(margin):
    return 0.5 + 0.5 * np.tanh(margin / 2)


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse linear model, stored as sorted feature hashes and their nonzero weights."""

    coordinates: np.ndarray
    weights: np.ndarray

    def score(self, text_col: str = "text") -> Column:
        """Return the probability that the whole text is toxic. Null or blank text uses only the first bias feature."""
        spark = SparkSession.active()
        score_fn = partial(
            _score_texts,
            FeatureVocabulary(spark, self.coordinates),
            spark.sparkContext.broadcast(self.weights),
        )
        return apply_text_udf(score_fn, "double", to_valid_unicode(text_col))

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame(
            pa.table({"coordinate": self.coordinates, "weight": self.weights})
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        table = spark.read.parquet(path).toArrow().sort_by("coordinate")
        return cls(table["coordinate"].to_numpy(), table["weight"].to_numpy())


@dataclass(frozen=True)
class FtrlTrainer:
    """FTRL-Proximal trainer. The first four hyperparameters and the per-coordinate accumulators `z` and `n` follow the paper.

    Only features chosen by `select_informative_features` get a coordinate; with few labels, the model
    would otherwise overfit to each example's rare words. `max_features` bounds the data that is
    collected and broadcast, at 16 bytes per feature.
    """

    alpha: float = 4.0
    beta: float = 1.0
    l1: float = 4.0
    l2: float = 0.0
    epochs: int = 4
    shard_examples: int = 5_000
    max_features: int = 500_000
    min_lift: float = 4.0
    min_evidence: float = 8.0

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return (z.clip(-self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def update(
        self,
        state: np.ndarray,
        coordinates: np.ndarray,
        label: int,
        values: np.ndarray | float = 1.0,
    ) -> None:
        """Update `state` in place from one sparse example with `values` at `coordinates`."""
        z = state[0, coordinates]
        n = state[1, coordinates]
        weights = self.weights(z, n)
        gradient = (_sigmoid((weights * values).sum()) - label) * values
        new_n = n + gradient * gradient
        state[0, coordinates] = (
            z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights
        )
        state[1, coordinates] = new_n

    def train(
        self,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        seed: int = 0,
    ) -> ToxicityModel:
        """Fit a model on the texts of at most `max_examples` labels (`doc_id`, `toxic` as 0 or 1).

        Labels with a null field or no matching document are ignored, and (text, label) pairs are
        deduplicated. With no examples, every text scores 0.5. Shard assignment and example order are
        hash-based, so the model does not depend on input partitioning.
        """
        sampled_labels = sample_labels(
            labels.select("doc_id", col("toxic").cast("int").alias("label")),
            max_examples,
            seed,
        )
        texts = docs.select("doc_id", to_valid_unicode().alias("text"))
        with Workspace(docs.sparkSession) as workspace:
            labelled = workspace.store(
                texts.join(broadcast(sampled_labels), "doc_id")
                .select("text", "label")
                .distinct()
            )
            hashes = select_informative_features(
                labelled, self.max_features, self.min_lift, self.min_evidence
            )
            vector = apply_text_udf(
                partial(_vectorize_texts, FeatureVocabulary(docs.sparkSession, hashes)),
                _SPARSE_VECTOR_SCHEMA,
                col("text"),
            )
            examples = labelled.select(
                xxhash64("text", "label").alias("example"),
                "label",
                vector.alias("vector"),
            )
            examples = workspace.store(examples, replacing=labelled)

            state = np.zeros((2, len(hashes)), np.float32)
            num_shards = math.ceil(examples.count() / self.shard_examples)
            for epoch in range(self.epochs if num_shards else 0):
                sort_key = xxhash64(lit(seed), lit(epoch), "example")
                self._run_epoch(
                    state, examples.withColumn("order", sort_key), num_shards
                )
        weights = self.weights(*state)
        return ToxicityModel(hashes[weights != 0], weights[weights != 0])

    def _run_epoch(
        self, state: np.ndarray, examples: DataFrame, num_shards: int
    ) -> None:
        """Train shards in parallel and average them per coordinate into `state`, weighted by their increase in `n` (`evidence`)."""
        broadcast_state = examples.sparkSession.sparkContext.broadcast(state)
        sharded = examples.repartitionById(
            num_shards, pmod("order", lit(num_shards)).cast("int")
        )
        shard_updates = sharded.sortWithinPartitions("order").mapInArrow(
            partial(self._learn, broadcast_state),
            "coordinate int, position float, evidence float",
        )
        weighted_mean = F.sum(col("position").cast("double") * col("evidence")) / F.sum(
            "evidence"
        )
        merged_updates = shard_updates.groupBy("coordinate").agg(
            weighted_mean.cast("float").alias("position"),
            F.sum("evidence").cast("float").alias("evidence"),
        )
        with Workspace(examples.sparkSession) as workspace:
            coordinates, scaled_z, delta_n = (
                column.to_numpy()
                for column in workspace.store(merged_updates).toArrow().columns
            )
        broadcast_state.destroy()
        state[1, coordinates] += delta_n
        state[0, coordinates] = scaled_z * (self.beta + np.sqrt(state[1, coordinates]))

    def _learn(
        self, broadcast_state: Broadcast, shard: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        state = broadcast_state.value.copy()
        for batch in shard:
            row_indices, coordinates, values = batches.flatten_lists(
                batch["vector"], "coordinate", "value"
            )
            offsets = np.searchsorted(row_indices, np.arange(len(batch) + 1))
            for label, start, end in zip(
                batch["label"].to_pylist(), offsets, offsets[1:]
            ):
                self.update(state, coordinates[start:end], label, values[start:end])
        updated_coordinates = np.flatnonzero(
            state[1] > broadcast_state.value[1]
        ).astype(np.int32)
        z, n = state[:, updated_coordinates]
        scaled_z = z / (self.beta + np.sqrt(n))
        delta_n = n - broadcast_state.value[1, updated_coordinates]
        yield pa.record_batch(
            {
                "coordinate": updated_coordinates,
                "position": scaled_z,
                "evidence": delta_n,
            }
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add `score`, which depends only on the row's text, and `predicted`: 1 if `score` >= `threshold`, else 0."""
    return docs.withColumn("score", model.score()).withColumn(
        "predicted", (col("score") >= threshold).cast("int")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, unchanged."""
    return docs.where(model.score() < threshold)


def is_held_out() -> Column:
    """Return whether `doc_id` is in the holdout set, the third of all ids reserved for evaluation."""
    return crc32(col("doc_id").cast("string")) % 3 == 1
