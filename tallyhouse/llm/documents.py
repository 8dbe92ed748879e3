"""Helpers for reading text tables, building document keys, and joining results back to input rows.

A documents table has an integer `doc_id`, a `text` column and any number of other columns. Operators
pass the other columns through unchanged, unless a result column of the same name replaces one.

Ids may be duplicated or null. A document is identified by its id and text together: rows that share
both are the same document and get the same result. Where order matters, documents are sorted by
id (nulls last) and then by a hash of the text.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when, xxhash64

from tallyhouse.llm.columns import to_utf8_bytes
from tallyhouse.operators.joins import skewed_join
from tallyhouse.session import force_skew_join_optimization

DOC_KEY = ["id", "variant"]
_NULL_ID_SENTINEL = (1 << 63) - 1


def read(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read the table `<name>.parquet` from `source_dir`."""
    force_skew_join_optimization(spark)
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def _doc_key_columns() -> list[Column]:
    document_id = coalesce(col("doc_id").cast("long"), lit(_NULL_ID_SENTINEL))
    return [
        document_id.alias("id"),
        xxhash64(coalesce("text", lit(""))).alias("variant"),
    ]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each row's `DOC_KEY` and its `text` as UTF-8 bytes."""
    return docs.select(*_doc_key_columns(), to_utf8_bytes().alias("text"))


def pack_rows(docs: DataFrame) -> DataFrame:
    """Select each row's `DOC_KEY` and pack all input columns into a `row` struct to avoid name collisions."""
    return docs.select(*_doc_key_columns(), struct("*").alias("row"))


def restore_doc_id(document_id: Column) -> Column:
    """Convert a key's `id` back to `doc_id`, mapping the sentinel to null."""
    return when(document_id != _NULL_ID_SENTINEL, document_id)


def join_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join `pack_rows(docs)` with `results`, which must have at most one row per `DOC_KEY`."""
    return skewed_join(pack_rows(docs), results, DOC_KEY, "left")


def unpack_rows(rows: DataFrame, results: Mapping[str, Column]) -> DataFrame:
    """Expand the `row` struct into columns. Each result replaces the column of the same name or is appended."""
    columns = {
        name.lower(): col("row")[name].alias(name)
        for name in rows.schema["row"].dataType.names
    }
    columns |= {name: result.alias(name) for name, result in results.items()}
    return rows.select(*columns.values())


def with_struct_fields(docs: DataFrame, result: Column) -> DataFrame:
    """Add each field of the `result` struct as a column, evaluating the struct only once."""
    rows = docs.select(struct("*").alias("row"), result.alias("result"))
    return unpack_rows(
        rows,
        {name: col("result")[name] for name in rows.schema["result"].dataType.names},
    )


def sample_labels(labels: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Sample at most `max_rows` distinct rows by a hash of `doc_id`. The limit makes the result safe to broadcast."""
    distinct_labels = labels.dropna().distinct()
    return distinct_labels.orderBy(
        xxhash64("doc_id", lit(seed)), *distinct_labels.columns
    ).limit(max_rows)
