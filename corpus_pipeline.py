"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes the previous stage's output and the directory containing the `documents`, `labels`
and `benchmark` tables. All stages except the last preserve the input columns, regardless of their
names. Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.documents import read
from tallyhouse.llm.paragraph_dedup import strip_repeated_paragraphs
from tallyhouse.llm.queries import toxicity_model
from tallyhouse.llm.sentence_pieces import SentencePieceVocabulary, encode_and_verify
from tallyhouse.llm.simhash import drop_near_duplicates
from tallyhouse.llm.toxicity import drop_toxic
from tallyhouse.storage.scratch import Workspace


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on `labels`. Null text is treated as empty."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster. Null and blank texts form one cluster."""
    return drop_near_duplicates(docs)


def deduplicate_paragraphs(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate paragraphs and passages, dropping documents left empty. Null and blank texts are kept."""
    return strip_repeated_paragraphs(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap the benchmark. Null and blank texts are kept."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace the `token_ids`, `n_tokens` and `lossless` columns. `token_ids` is null for null text."""
    return encode_and_verify(docs, SentencePieceVocabulary(spark))


STAGES = [
    ("toxicity", filter_toxicity),
    ("simhash_near_dedup", deduplicate_documents),
    ("substring_dedup", deduplicate_paragraphs),
    ("benchmark_decontamination", decontaminate),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Each output replaces the previous checkpoint in shared storage."""
    docs = read(spark, sf_dir, "documents")
    checkpoint = None
    with Workspace(spark) as workspace:
        for _, stage in STAGES:
            docs = checkpoint = workspace.store(
                stage(spark, docs, sf_dir), replacing=checkpoint
            )
        return workspace.keep(docs)
