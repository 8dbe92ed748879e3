"""Select documents that resemble a target corpus using importance resampling.

Based on Xie et al., "Data selection for language models via importance resampling" (2023). The target
and raw corpora are each modelled as a bag of hashed unigrams and bigrams. A document's weight is its
likelihood ratio under the two models, and the Gumbel top-k trick samples by weight without replacement.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnotnull,
    lit,
    log,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tallyhouse.llm import batches
from tallyhouse.llm.columns import limit_arrow_batch_size, apply_text_udf, to_utf8_bytes
from tallyhouse.llm.documents import (
    DOC_KEY,
    restore_doc_id,
    select_keyed_texts,
    sample_labels,
)
from tallyhouse.llm.hashing import NON_SPACE, TokenizedWords
from tallyhouse.operators.ordering import add_row_numbers
from tallyhouse.storage.scratch import Workspace

NUM_BUCKETS = 1 << 16
MAX_TARGET_DOCUMENTS = 1_000_000


def _extract_hashed_features(
    texts: pa.Array, num_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of every unigram and bigram. Punctuation stays attached to its word."""
    words = TokenizedWords(texts, NON_SPACE)
    gram_starts, hashes = map(np.concatenate, zip(words.grams(1), words.grams(2)))
    return words.owners[gram_starts], (
        (hashes >> 32) * np.uint64(num_buckets) >> 32
    ).view(np.int64)


def count_features(docs: DataFrame, num_buckets: int = NUM_BUCKETS) -> np.ndarray:
    """Count the features in each bucket across all texts, pre-aggregating within each partition."""

    def count_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_buckets, np.int64)
        for texts in (batch[0] for batch in record_batches):
            for row_slice in batches.iter_slices(batches.byte_view(texts)[1]):
                counts += np.bincount(
                    _extract_hashed_features(texts[row_slice], num_buckets)[1],
                    minlength=num_buckets,
                )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    limit_arrow_batch_size(docs.sparkSession)
    totals = (
        docs.select(to_utf8_bytes().alias("text"))
        .mapInArrow(count_partition, "bucket long, n long")
        .groupBy("bucket")
        .sum("n")
    )
    totals = totals.toArrow()  # At most `num_buckets` rows
    counts = np.zeros(num_buckets, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


@dataclass(frozen=True)
class ImportanceModel:
    """Holds the log ratio of target probability to raw probability for each feature bucket."""

    log_ratios: np.ndarray

    @classmethod
    def fit(
        cls, target: DataFrame, raw: DataFrame, num_buckets: int = NUM_BUCKETS
    ) -> "ImportanceModel":
        """Fit the target and raw models on the `text` column of their DataFrames.

        The target is smoothed towards the raw distribution with an average of one pseudocount per bucket.
        This keeps every ratio nonzero, and an empty target gives every document the same weight.
        """
        raw_counts = count_features(raw, num_buckets) + 1
        target_counts = count_features(target, num_buckets)
        raw_probs = raw_counts / raw_counts.sum()
        target_probs = (target_counts + num_buckets * raw_probs) / (
            target_counts.sum() + num_buckets
        )
        return cls(np.log(target_probs / raw_probs))

    def weigh(self, text: Column) -> Column:
        """Compute a struct of `n_features` and `log_weight` from a column of UTF-8 bytes."""
        return apply_text_udf(
            self._weigh, "struct<n_features: long, log_weight: double>", text
        )

    def _weigh(self, texts: pa.Array) -> pa.Array:
        text_indices, features = _extract_hashed_features(texts, len(self.log_ratios))
        return batches.make_struct_array(
            n_features=np.bincount(text_indices, minlength=len(texts)),
            log_weight=np.bincount(
                text_indices, self.log_ratios[features], len(texts)
            ).astype(np.float64),
        )


def select_target_documents(
    docs: DataFrame, ids: DataFrame, max_documents: int = MAX_TARGET_DOCUMENTS
) -> DataFrame:
    """Return the documents whose `doc_id` is in `ids`, using at most `max_documents` of the ids."""
    return docs.join(
        broadcast(sample_labels(ids.select("doc_id"), max_documents, seed=0)),
        "doc_id",
        "left_semi",
    )


def resample(
    docs: DataFrame, model: ImportanceModel, size: int, seed: int = 0
) -> DataFrame:
    """Sample `size` rows without replacement, with each draw proportional to the importance weights.

    Returns every row with `doc_id`, `n_features`, `log_weight`, `sample_key` (the log weight plus Gumbel
    noise), a 1-based `rank` by descending key, and a `selected` flag. The noise comes from a hash of the
    seed and the document key, so the sample is deterministic across partitionings and task retries.

    Null and blank texts have no features and a null `sample_key`. They rank last and are never selected.
    Duplicate rows of a document tie and receive consecutive ranks.
    """
    uniform = (shiftrightunsigned(xxhash64(lit(seed), *DOC_KEY), 12) + 0.5) / (1 << 52)
    sample_key = when(col("n_features") > 0, col("log_weight") - log(-log(uniform)))
    weighted = (
        select_keyed_texts(docs)
        .select(*DOC_KEY, model.weigh(col("text")).alias("weight"))
        .select(*DOC_KEY, "weight.*")
    )
    with Workspace(docs.sparkSession) as workspace:
        scored = workspace.store(weighted.withColumn("sample_key", sample_key))
        # Ranks are computed per range partition, so the top k rows are never collected into a single task.
        sort_key = coalesce(-col("sample_key"), lit(float("inf")))
        ranked = add_row_numbers(
            scored.withColumn("descending", sort_key), "rank", ["descending", *DOC_KEY]
        )
    is_selected = (col("rank") <= size) & isnotnull("sample_key")
    metric_cols = ["n_features", "log_weight", "sample_key", "rank"]
    return ranked.select(
        restore_doc_id(col("id")).alias("doc_id"),
        *metric_cols,
        is_selected.alias("selected"),
    )
