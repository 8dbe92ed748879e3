"""Tune parallelism and join strategies based on table size."""

from threading import Lock

from pyspark.sql import DataFrame, SparkSession

# About a million order lines in Parquet, which expand to roughly a hundred MB once joined and sorted.
FILE_BYTES_PER_TASK = 8 << 20
# Above this limit, tracking shuffle blocks costs more than letting tasks spill.
MAX_TASKS = 10_000

_MIN_TASKS_CONF = "spark.tallyhouse.minTasks"
_INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_MIN_PARTITIONS_CONFS = (
    "spark.sql.files.minPartitionNum",
    "spark.sql.adaptive.coalescePartitions.minPartitionNum",
)
_min_tasks_lock = Lock()


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Raise the session's minimum parallelism to suit a newly read table, and return the table unchanged.

    Spark sizes tasks by compressed bytes, and narrow rows compress so well that each core gets
    millions of them at once. Scaling the task count with the largest table keeps the data per task
    constant as tables grow. Small tables have no effect, small shuffle partitions are still
    coalesced, and user-configured values are not overridden.
    """
    spark = df.sparkSession
    num_tasks = min(estimate_size_bytes(df) // FILE_BYTES_PER_TASK, MAX_TASKS)
    if num_tasks <= spark.sparkContext.defaultParallelism:
        return df
    with _min_tasks_lock:
        previous_min_tasks = spark.conf.get(_MIN_TASKS_CONF, None)
        if num_tasks > int(previous_min_tasks or 0):
            shuffle_confs = (
                [_INITIAL_PARTITIONS_CONF]
                if num_tasks > get_shuffle_partitions(spark)
                else []
            )
            for name in (*_MIN_PARTITIONS_CONFS, *shuffle_confs, _MIN_TASKS_CONF):
                if spark.conf.get(name, None) in (None, previous_min_tasks):
                    spark.conf.set(name, num_tasks)
    return df


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive coalescing."""
    return int(
        spark.conf.get(_INITIAL_PARTITIONS_CONF, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. For a stored table, this is its file size."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def broadcast_limit(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes, which is negative if disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the whole table fits within the auto-broadcast join threshold."""
    return estimate_size_bytes(df) <= broadcast_limit(df.sparkSession)


def hint_shuffle_if_large(df: DataFrame, strategy: str = "merge") -> DataFrame:
    """Add a join hint to a large table so that a narrow projection of it isn't broadcast.

    The optimizer estimates a projection as a fraction of the compressed file size, but in memory it is
    about 40 times larger. If the join keys are unique, the "shuffle_hash" `strategy` also avoids
    sorting the other side.
    """
    return df if is_broadcastable(df) else df.hint(strategy)
