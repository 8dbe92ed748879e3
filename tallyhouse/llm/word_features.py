"""Hashed word features and feature selection for linear classifiers.

Hashes use the full 64 bits to avoid collisions. With only a few million buckets, a book-length text
would fill most of them and pick up the weights of words it does not contain.
"""

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, desc, explode

from tallyhouse.llm import batches
from tallyhouse.llm.columns import apply_text_udf
from tallyhouse.llm.hashing import ALPHANUMERIC, TokenizedWords, mix64
from tallyhouse.storage.scratch import Workspace

# A text gets one bias feature per word-count threshold it reaches, so every text has the first one.
# This lets a model require more evidence from long texts, which are more prone to spurious matches.
_BIAS_LENGTH_BOUNDS = np.append(0, 2 ** np.arange(6, 21))
BIAS_FEATURES = np.arange(len(_BIAS_LENGTH_BOUNDS))

_SKIP_GRAM_GAPS = (1, 2)
_STEM_BYTES = range(4, 9)
_FILTER_SLOTS_PER_FEATURE = 16


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and feature hash of every feature occurrence.

    A text's features are its `BIAS_FEATURES`, lowercased unigrams, bigrams, skip-grams, and word
    prefixes, which act as stems and generalize to unseen inflections.
    """
    words = TokenizedWords(pc.utf8_lower(texts), ALPHANUMERIC)
    feature_groups = [words.grams(1), words.grams(2)]
    for gap in _SKIP_GRAM_GAPS:
        word_indices = np.flatnonzero(words.remaining > gap + 1)
        feature_groups.append(
            (
                word_indices,
                mix64(
                    words.hashes[word_indices] * np.uint64(3)
                    + words.hashes[word_indices + gap + 1]
                ),
            )
        )
    padded = np.concatenate((words.data, np.zeros(8, np.uint8)))
    prefixes = np.ndarray(len(words.data), "<u8", padded, strides=1)[words.starts]
    lengths = words.ends - words.starts
    for length in _STEM_BYTES:
        word_indices = np.flatnonzero(lengths >= length)
        feature_groups.append(
            (word_indices, mix64(prefixes[word_indices] << 64 - 8 * length))
        )
    word_indices, hashes = map(np.concatenate, zip(*feature_groups))
    bias_text_indices, biases = np.nonzero(
        np.diff(words.offsets)[:, None] >= _BIAS_LENGTH_BOUNDS
    )
    return np.concatenate(
        (words.owners[word_indices], bias_text_indices)
    ), np.concatenate((hashes.view(np.int64), biases))


class FeatureVocabulary:
    """Broadcast array of sorted feature hashes. A feature's coordinate is its index in the array."""

    def __init__(self, spark: SparkSession, hashes: np.ndarray):
        self.size = len(hashes)
        self._hashes = spark.sparkContext.broadcast(hashes)

    @cached_property
    def _sieve(self) -> np.ndarray:
        """Bitmap prefilter on the hashes' low bits, used to skip the binary search for most unknown features."""
        bitmap = np.zeros(
            1 << (self.size * _FILTER_SLOTS_PER_FEATURE).bit_length(), bool
        )
        bitmap[self._hashes.value & len(bitmap) - 1] = True
        return bitmap

    def counts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, coordinate and count of each in-vocabulary feature per text, sorted by text index."""
        text_indices, hashes = features(texts)
        candidates = np.flatnonzero(self._sieve[hashes & len(self._sieve) - 1])
        coordinates = np.searchsorted(self._hashes.value, hashes[candidates])
        in_vocabulary = (
            self._hashes.value.take(coordinates, mode="clip") == hashes[candidates]
        )
        keys, counts = np.unique(
            text_indices[candidates[in_vocabulary]] << 32 | coordinates[in_vocabulary],
            return_counts=True,
        )
        return keys >> 32, keys.astype(np.int32), counts

    def text_frequencies(self, texts: DataFrame) -> np.ndarray:
        """Return each feature's document frequency in the `text` column, pre-aggregating within each partition."""

        def count_partition(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(self.size, np.int64)
            for column in (batch["text"] for batch in record_batches):
                for chunk in batches.iter_slices(batches.byte_view(column)[1]):
                    np.add.at(totals, self.counts(column[chunk])[1], 1)
            yield pa.record_batch(
                {"coordinate": np.flatnonzero(totals), "n": totals[totals > 0]}
            )

        partial_counts = texts.select("text").mapInArrow(
            count_partition, "coordinate long, n long"
        )
        coordinates, totals = (
            partial_counts.groupBy("coordinate").sum("n").toArrow().columns
        )
        frequencies = np.zeros(self.size, np.int64)
        frequencies[coordinates.to_numpy()] = totals.to_numpy()
        return frequencies


def select_informative_features(
    examples: DataFrame, max_features: int, min_lift: float, min_evidence: float
) -> np.ndarray:
    """Return the sorted hashes of `BIAS_FEATURES` and of the `text` features that predict `label` 1.

    Candidates are the `max_features` most frequent features that occur in more than one positive
    example. A candidate is kept if its rate among positives is over `min_lift` times its rate among
    negatives and its G statistic is at least `min_evidence`. The G-test filters out chance
    associations in small samples. The lift threshold filters out common words, whose weak
    associations become statistically significant in large samples.
    """
    is_positive = col("label") == 1
    n_positive, n_negative = examples.agg(
        count_if(is_positive), count_if(~is_positive)
    ).first()
    positive_hashes = examples.where(is_positive).select(
        apply_text_udf(_distinct_feature_hashes, "array<long>", col("text")).alias(
            "hashes"
        )
    )
    candidates = (
        positive_hashes.select(explode("hashes").alias("hash"))
        .groupBy("hash")
        .count()
        .where(col("count") > 1)
    )
    with Workspace(examples.sparkSession) as workspace:
        top_features = workspace.store(
            candidates.orderBy(desc("count"), "hash").limit(max_features)
        ).toArrow()
    hashes, positive_counts = (
        column.to_numpy() for column in top_features.sort_by("hash").columns
    )
    negative_counts = FeatureVocabulary(examples.sparkSession, hashes).text_frequencies(
        examples.where(~is_positive)
    )

    observed = np.array(
        [
            [positive_counts, n_positive - positive_counts],
            [negative_counts, n_negative - negative_counts],
        ]
    )
    exceeds_min_lift = (
        positive_counts * n_negative > min_lift * negative_counts * n_positive
    )
    return np.union1d(
        hashes[exceeds_min_lift & (g_statistic(observed) >= min_evidence)],
        BIAS_FEATURES,
    )


def g_statistic(observed: np.ndarray) -> np.ndarray:
    """Compute Dunning's log-likelihood ratio (G-test of independence) for contingency tables on the first two axes."""
    expected = (
        observed.sum(0, keepdims=True)
        * observed.sum(1, keepdims=True)
        / observed.sum((0, 1))
    )
    ratios = np.divide(
        observed, expected, out=np.ones(observed.shape), where=observed > 0
    )
    return 2 * (observed * np.log(ratios)).sum((0, 1))


def _distinct_feature_hashes(texts: pa.Array) -> pa.Array:
    text_indices, hashes = features(texts)
    order = np.lexsort((hashes, text_indices))
    order = order[
        batches.run_start_mask(text_indices[order])
        | batches.run_start_mask(hashes[order])
    ]
    return batches.group_into_lists(text_indices[order], len(texts), hashes[order])
