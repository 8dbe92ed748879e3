"""Row numbers, running totals, ranks and medians over groups too large for one task.

A plain window function sorts each group in a single task. These operators range-partition the rows,
compute within each partition, and add an offset from the preceding partitions. Spark samples to choose
the boundaries, so the partitions are materialized before use; the results don't depend on the boundaries.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    get,
    isnotnull,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from tallyhouse.operators.joins import null_safe_join
from tallyhouse.storage.scratch import materialize

# monotonically_increasing_id stores a row's position within its partition in the lower 33 bits.
_POSITION_MASK = (1 << 33) - 1


def add_row_numbers(
    df: DataFrame, output_col: str, order_by: Sequence[str], first: int = 1
) -> DataFrame:
    """Add consecutive row numbers as `output_col`, starting at `first`, in ascending order with nulls first.

    `order_by` should uniquely identify each row.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    position = monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    indexed_df = materialize(
        sorted_df.withColumns({"_range": spark_partition_id(), "_position": position})
    )

    partition_sizes = dict(
        indexed_df.groupBy("_range").count().collect()
    )  # one row per shuffle partition
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=first,
    )
    partition_offset = get(
        expr(f"array({', '.join(f'{offset}L' for offset in offsets)})"), "_range"
    )
    return indexed_df.withColumn(output_col, partition_offset + col("_position")).drop(
        "_range", "_position"
    )


def add_exclusive_running_sum(
    df: DataFrame,
    output_col: str,
    amount: str,
    group_by: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Add `output_col`: the sum of `amount` over the group's preceding rows, or 0 if none. Nulls sort first."""
    partitioned_df = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )

    preceding_window = Window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        partitioned_df.groupBy("_range", *group_by)
        .agg(F.sum(amount).alias("_carried"))
        .withColumn(
            "_carried",
            F.sum("_carried").over(
                preceding_window.partitionBy(*group_by).orderBy("_range")
            ),
        )
        .where(isnotnull("_carried"))
    )
    local_sum = F.sum(amount).over(
        preceding_window.partitionBy("_range", *group_by).orderBy(*order_by)
    )
    # Only a partition's first group can start in an earlier one, so `offsets` has at most one row per partition.
    joined = null_safe_join(
        partitioned_df, broadcast(offsets), ["_range", *group_by], "left"
    )
    running_sum = coalesce("_carried", lit(0)) + coalesce(local_sum, lit(0))
    return joined.select(*df.columns, running_sum.alias(output_col))


def compute_cumulative_counts(
    df: DataFrame, group_by: Sequence[str], value: str
) -> DataFrame:
    """Return one row per group and distinct value, counting the group's rows `equal` to and `below` that value."""
    counts = df.groupBy(*group_by, value).agg(count("*").alias("equal"))
    return add_exclusive_running_sum(counts, "below", "equal", group_by, [value])


def rank_descending(
    df: DataFrame, value: str, scopes: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add one rank column per scope: 1 plus the number of rows in the group with a greater, non-null `value`.

    `scopes` maps each output column name to its grouping columns.
    """
    ranked_df = df = df.withColumn("_negated", -col(value))
    for output_col, group_by in scopes.items():
        join_keys = [*group_by, "_negated"]
        ranks = compute_cumulative_counts(df, group_by, "_negated").select(
            *join_keys, (col("below") + 1).alias(output_col)
        )
        ranked_df = null_safe_join(ranked_df, ranks, join_keys)
    return ranked_df.drop("_negated")


def exact_median(
    df: DataFrame, output_col: str, group_by: Sequence[str], value: str
) -> DataFrame:
    """Return the exact median of `value` per group, ignoring nulls. Groups with only nulls are omitted."""
    cumulative_counts = compute_cumulative_counts(
        df.where(isnotnull(value)), group_by, value
    )
    group_sizes = cumulative_counts.groupBy(*group_by).agg(
        F.sum("equal").alias("_size")
    )
    below = col("below")
    equal = col("equal")
    size = col("_size")
    middle_values = null_safe_join(cumulative_counts, group_sizes, group_by).where(
        (2 * below <= size) & (size <= 2 * (below + equal))
    )
    return middle_values.groupBy(*group_by).agg(avg(value).alias(output_col))


def add_quantile_scores(
    df: DataFrame, measures: Mapping[str, Column], levels: int
) -> DataFrame:
    """Add a quantile score from 1 to `levels` for each named numeric measure, which must not be null.

    A row with s of the n rows strictly below it scores 1 + floor(levels * s / n), so ties get the
    same score. Only the lower bound of each score is needed to score the rows.
    """
    df = materialize(df)
    values = df.select(*(measure.alias(name) for name, measure in measures.items()))
    cumulative_counts = compute_cumulative_counts(
        values.unpivot([], list(measures), "measure", "value"), ["measure"], "value"
    )
    score = expr(f"1 + {levels} * below div {df.count()}")
    thresholds = (
        cumulative_counts.groupBy("measure", score.alias("score"))
        .agg(F.min("value"))
        .collect()
    )  # at most `levels` rows per measure

    scores = {name: lit(1) for name in measures}
    for name, level, lower_bound in sorted(thresholds):
        scores[name] = when(measures[name] >= lower_bound, level).otherwise(
            scores[name]
        )
    return df.withColumns(scores)
