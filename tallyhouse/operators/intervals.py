"""Operators on half-open date intervals [`start`, `stop`). A null `stop` means the period is open-ended.

Rows are aggregated to one per key and day before any window function runs. Window size is therefore
bounded by the number of days, however many periods a key has, and periods are never compared pairwise.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_if,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from tallyhouse.operators.joins import skewed_join


def to_interval(first_day: str, last_day: str) -> tuple[Column, Column]:
    """Convert an inclusive date range to half-open `start` and `stop` columns."""
    return col(first_day).alias("start"), date_add(last_day, 1).alias("stop")


def count_active_periods(
    periods: DataFrame, key: str, *aggregates: Column
) -> DataFrame:
    """Return one row per key and `day` on which a period starts or stops. Periods must not be empty.

    `starts` counts the periods that start on that day, and `open` counts all that cover it. Additional
    `aggregates` can reference the period columns and `step`, which is 1 for a start and -1 for a stop.
    """
    boundary_events = array(
        struct(col("start").alias("day"), lit(1).alias("step")),
        struct(col("stop").alias("day"), lit(-1).alias("step")),
    )
    daily_changes = (
        periods.select("*", inline(boundary_events))
        .where(isnotnull("day"))
        .groupBy(key, "day")
        .agg(
            count_if(col("step") == 1).alias("starts"),
            F.sum("step").alias("open"),
            *aggregates
        )
    )
    return daily_changes.withColumn(
        "open", F.sum("open").over(Window.partitionBy(key).orderBy("day"))
    )


def resolve_overlaps(periods: DataFrame, key: str, value: str) -> DataFrame:
    """Flatten each key's periods into non-overlapping intervals, merging adjacent ones with the same value.

    On each day the period with the latest start takes precedence, with ties broken by the greatest value,
    which must not be null. An older period resumes once the newer ones have stopped, unless they last
    until the maximum supported date.
    """
    periods = periods.where(isnull("stop") | (col("start") < col("stop")))
    days = count_active_periods(
        periods, key, F.max(when(col("step") == 1, col(value))).alias(value)
    )

    # Days on which a period starts or none is active are already resolved, leaving few to look up.
    is_unresolved = isnull(value) & (col("open") > 0)
    resumed = _max_covering_value(
        periods, days.where(is_unresolved), key, struct("start", value)
    )
    timeline = (
        days.where(~is_unresolved)
        .select(key, "day", value)
        .unionByName(resumed.select(key, "day", col("greatest")[value].alias(value)))
    )
    day_window = Window.partitionBy(key).orderBy("day")
    return (
        timeline.withColumn(
            "_changed", ~col(value).eqNullSafe(lag(value).over(day_window))
        )
        .where("_changed")
        .select(
            key,
            value,
            col("day").alias("start"),
            lead("day").over(day_window).alias("stop"),
        )
        .where(isnotnull(value) & (col("start") <= lit(date.max)))
    )


def join_covering_period(
    daily_df: DataFrame, periods: DataFrame, key: str
) -> DataFrame:
    """Point-in-time join each row to its key's period that covers its `day`, dropping unmatched rows.

    `daily_df` should have one row per key and day, and a key's periods must not overlap.
    """
    period_struct = struct(*(column for column in periods.columns if column != key))
    period_starts = periods.select(
        key,
        col("start").alias("day"),
        period_struct.alias("_period"),
        lit(False).alias("_row"),
    )
    timeline = daily_df.withColumn("_row", lit(True)).unionByName(
        period_starts, allowMissingColumns=True
    )
    fill_window = (
        Window.partitionBy(key)
        .orderBy("day", "_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        timeline.withColumn(
            "_period", last("_period", ignorenulls=True).over(fill_window)
        )
        .where(col("_row") & isnotnull("_period"))
        .select(*daily_df.columns, "_period.*")
        .where(isnull("stop") | (col("day") < col("stop")))
    )


def _max_covering_value(
    periods: DataFrame, days: DataFrame, key: str, value: Column
) -> DataFrame:
    """Return the `greatest` value among the periods that cover each key and `day`.

    The timeline is split into aligned blocks of 1, 2, 4, ... days. A period is covered by the first and
    last block of each size that fit inside it, and a day falls in one block of each size. Periods and
    days can therefore be matched with an equi-join on blocks, after aggregating each block to its maximum.
    """
    key_window = Window.partitionBy(key)
    origin = F.min("day").over(key_window)
    length = datediff(F.max("day").over(key_window), origin) + 1
    days = days.select(key, "day", origin.alias("_origin"), length.alias("_length"))
    key_spans = days.where(col("day") == col("_origin")).drop("day")

    start = greatest(datediff("start", "_origin"), lit(0))
    stop = least(datediff("stop", "_origin"), "_length")
    block_size = F.pow(2, "_level")
    first_block = ceil(start / block_size)
    last_block = floor(stop / block_size) - 1
    blocks = (
        skewed_join(periods, key_spans, key)
        .where(start < stop)
        .withColumn("_level", _explode_block_levels(stop - start))
        .where(first_block <= last_block)
        .withColumn("_block", explode(array(first_block, last_block)))
        .groupBy(key, "_level", "_block")
        .agg(F.max(value).alias("greatest"))
    )
    return (
        days.withColumn("_level", _explode_block_levels(col("_length")))
        .withColumn("_block", floor(datediff("day", "_origin") / block_size))
        .join(blocks, [key, "_level", "_block"])
        .groupBy(key, "day")
        .agg(F.max("greatest").alias("greatest"))
    )


def _explode_block_levels(length: Column) -> Column:
    """Generate one row for each level where 2 ** level is at most `length`."""
    return explode(sequence(lit(0), F.length(F.bin(length)) - 1))
