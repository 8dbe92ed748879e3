"""Jobs that run each operator with its default settings on the tables in a source directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    avg,
    coalesce,
    col,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
)

from tallyhouse.llm import importance, toxicity
from tallyhouse.llm.byte_pairs import BytePairVocabulary
from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.documents import read
from tallyhouse.llm.paragraph_dedup import remove_repeated_paragraphs
from tallyhouse.llm.quality_rules import score_quality
from tallyhouse.llm.sentence_pieces import SentencePieceVocabulary, encode_and_verify
from tallyhouse.llm.simhash import find_near_duplicate_groups
from tallyhouse.llm.suffix_dedup import remove_repeated_bytes
from tallyhouse.llm.token_counts import count_line_tokens


def token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each document's tokens and attribute them to its lines."""
    counts = count_line_tokens(
        read(spark, source_dir, "documents"), BytePairVocabulary(spark)
    )
    return counts.select("doc_id", "n_tokens", "n_unattributed", "sections")


def simhash_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(read(spark, source_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarise the matching items."""
    contamination = find_contamination(
        read(spark, source_dir, "documents"), read(spark, source_dir, "benchmark")
    )
    joined_item_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    item_columns = [
        size("item_ids").cast("long").alias("n_items"),
        sha2(joined_item_ids, 256).alias("items_sha256"),
    ]
    return contamination.select(
        "doc_id", "n_words", "n_hit", *item_columns, "contaminated"
    )


def importance_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """Importance-resample documents towards those labelled good, using the fraction of good labels as the sampling rate."""
    docs = read(spark, source_dir, "documents")
    labels = read(spark, source_dir, "labels")
    is_good = col("quality") == 1
    model = importance.ImportanceModel.fit(
        importance.select_target_documents(docs, labels.where(is_good)), docs
    )
    good_fraction = labels.agg(coalesce(avg(is_good.cast("int")), lit(1.0))).first()[0]
    return importance.resample(docs, model, round(good_fraction * docs.count()))


def paragraph_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's text with duplicates of earlier paragraphs and passages removed."""
    deduplicated = remove_repeated_paragraphs(read(spark, source_dir, "documents"))
    return deduplicated.select(
        "doc_id", "text", "n_words", "n_removed_words", "removed", "source_doc_ids"
    )


def toxicity_model(spark: SparkSession, source_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the holdout set."""
    labels = read(spark, source_dir, "labels").where(~toxicity.is_held_out())
    return toxicity.FtrlTrainer().train(read(spark, source_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those in the holdout set."""
    scored = toxicity.score_toxicity(
        read(spark, source_dir, "documents"), toxicity_model(spark, source_dir)
    )
    return scored.select(
        "doc_id", toxicity.is_held_out().alias("held_out"), "score", "predicted"
    )


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's text metrics, rule votes, quality score and filter decision."""
    base_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    return score_quality(read(spark, source_dir, "documents")).select(
        "doc_id", *base_columns, "kept", "quality", "votes"
    )


def sentence_piece_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode every document with BPE dropout and verify that it decodes to the same text."""
    encoded = encode_and_verify(
        read(spark, source_dir, "documents"), SentencePieceVocabulary(spark)
    )
    return encoded.select("doc_id", "n_tokens", "lossless", "token_ids")


def repeated_byte_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove repeated substrings of at least 100 bytes and return per-document statistics and a hash of the remaining bytes."""
    deduplicated = remove_repeated_bytes(read(spark, source_dir, "documents"))
    n_removed = aggregate(
        "removed",
        lit(0).cast("long"),
        lambda total, span: total + span.end - span.start,
    )
    return deduplicated.select(
        "doc_id",
        (length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
