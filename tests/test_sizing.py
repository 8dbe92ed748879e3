"""Tests that the partition count scales with table size. Thresholds are lowered to suit the small test tables."""

import pytest
from pyspark.sql.functions import xxhash64

from tallyhouse import sizing
from tallyhouse.sources.extracts import Extracts
from tallyhouse.storage.table import read_table, save


@pytest.fixture
def session(spark):
    isolated_session = spark.newSession()
    isolated_session.conf.set("spark.sql.shuffle.partitions", "8")
    return isolated_session


def generate_order_lines(spark, num_rows):
    return spark.range(num_rows, numPartitions=1).select(
        xxhash64("id").alias("sales_order_id")
    )


def get_max_partition_size(lines_df):
    orders_df = lines_df.select("sales_order_id").distinct()
    return max(
        orders_df.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    )


def test_partition_size_stays_bounded_as_extract_grows(session, tmp_path, monkeypatch):
    monkeypatch.setattr(sizing, "FILE_BYTES_PER_TASK", 4000)
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    for scale in (1, 3):
        lines_df = generate_order_lines(
            session, 1000 * scale * session.sparkContext.defaultParallelism
        )
        lines_df.write.parquet(f"{tmp_path}/{scale}/sales_order_detail.parquet")
        assert (
            get_max_partition_size(
                Extracts(session, f"{tmp_path}/{scale}")["sales_order_detail"]
            )
            < 750
        )


def test_read_table_scales_shuffle_partitions_and_preserves_user_config(
    spark, session, target, monkeypatch
):
    save(generate_order_lines(spark, 100_000), target, "lines")
    session.conf.set("spark.sql.files.minPartitionNum", "3")
    read_table(session, target, "lines")
    assert sizing.get_shuffle_partitions(session) == 8
    monkeypatch.setattr(sizing, "FILE_BYTES_PER_TASK", 1000)
    read_table(session, target, "lines")
    assert (
        sizing.get_shuffle_partitions(session) >= 800
        and session.conf.get("spark.sql.files.minPartitionNum") == "3"
    )
