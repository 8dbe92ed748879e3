from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id, when, xxhash64

from tallyhouse.operators.joins import (
    fan_out_join,
    flag_matches,
    null_safe_join,
    repeat_rows,
    salted_join,
    skewed_join,
    split_join,
)
from tallyhouse.session import force_skew_join_optimization
from tests.comparison import assert_rows, get_final_plan

NO_BROADCAST_SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def get_max_partition_share(df):
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_skewed_join_splits_hot_key_between_aggregations(spark, settings):
    force_skew_join_optimization(spark)
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    df = spark.range(0, 60_000, numPartitions=8).select(
        skewed_key.alias("key"), xxhash64("id").alias("value")
    )
    with settings(NO_BROADCAST_SKEW_CONF):
        joined_df = skewed_join(df, df.groupBy("key").count(), "key")
        assert "skew=true" in get_final_plan(
            joined_df.groupBy("key").agg(F.max("value"), F.max("count"))
        )


def test_salted_join_matches_inner_join_and_balances_partitions(spark, settings):
    df = spark.range(3000).withColumn(
        "key", expr("if(id % 2 = 0, 0, nullif(id % 101, 7))")
    )
    lookup_df = spark.range(120).select(
        (col("id") % 90).alias("key"), col("id").alias("detail")
    )
    with settings({"spark.sql.adaptive.enabled": "false"}):
        joined_df = salted_join(df, lookup_df, "key", "id", block=20)
        assert_rows(joined_df, df.join(lookup_df, "key").collect())
        assert get_max_partition_share(joined_df) < 0.25


def test_fan_out_join_matches_inner_join_and_balances_partitions(spark):
    left = spark.createDataFrame(
        [(n, 0 if n < 200 else n % 7) for n in range(230)] + [(999, None)],
        "a int, key int",
    )
    right = spark.createDataFrame(
        [(n, 0 if n < 90 else n % 9) for n in range(110)] + [(999, None)],
        "b int, key int",
    )
    joined_df = fan_out_join(left, right, "key", "a", "b", block=10)
    assert_rows(joined_df, left.join(right, "key").collect())
    assert get_max_partition_share(joined_df) < 0.25


def test_repeat_rows_numbers_copies_and_balances_partitions(spark):
    counts = {"none": 0, "one": 1, "block": 50, "hot": 10_001}
    repeated_df = repeat_rows(
        spark.createDataFrame(list(counts.items()), "name string, n long"),
        "n",
        "no",
        block=50,
    )
    assert_rows(
        repeated_df, [(name, i + 1) for name, n in counts.items() for i in range(n)]
    )
    assert get_max_partition_share(repeated_df) < 0.25


def test_null_keys_match_only_in_null_safe_join(spark):
    left = spark.createDataFrame([(1,), (2,), (None,)], "key int")
    right = spark.createDataFrame(
        [(1, "a"), (1, "b"), (None, "c")], "key int, value string"
    )
    assert_rows(null_safe_join(left, right, ["key"]), [(1, "a"), (1, "b"), (None, "c")])
    assert_rows(
        flag_matches(left, right, ["key"], "found"),
        [(1, True), (2, False), (None, False)],
    )


def test_split_join_matches_inner_join(spark):
    left = spark.range(300).withColumn("key", expr("nullif(id % 9, 7)"))
    right = spark.range(200).select(
        expr("if(id < 150, 0, nullif(id % 12, 3)) AS key"), col("id").alias("match")
    )
    for block_size in (10, 1000):
        assert_rows(
            split_join(left, right, "key", "match", block_size),
            left.join(right, "key").collect(),
        )
