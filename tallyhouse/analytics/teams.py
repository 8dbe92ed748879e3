"""Attribute department sales to the managers assigned to the department at the time of sale.

Joining managers directly to sellers would scale quadratically with department size. Instead, sales
are pre-aggregated into a quarterly summary whose size is bounded by the number of days in a
quarter, and the managers' date spans are joined to that summary.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    date_sub,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    lag,
    least,
    sequence,
    struct,
    when,
)

from tallyhouse.analytics.sellers import daily_sales
from tallyhouse.analytics.workforce import department_versions, versions_to_intervals
from tallyhouse.functions.dates import quarter_start_date
from tallyhouse.functions.money import coalesce_zero
from tallyhouse.operators.intervals import join_covering_period
from tallyhouse.operators.joins import fan_out_join, skewed_join
from tallyhouse.plans.schema import DIM_MANAGER
from tallyhouse.plans.warehouse import preview_table
from tallyhouse.sources.extracts import Extracts
from tallyhouse.storage.scratch import materialize

_QUARTER_KEY = ["department_id", "quarter_start"]
_SPAN_KEY = [*_QUARTER_KEY, "first_day", "last_day"]
_MANAGER_QUARTER_KEY = ["manager_id", *_QUARTER_KEY]
# Bitmask of the days in a quarter, with one bit per day split across two longs.
_DAY_BITMASK_COLUMNS = ["early_days", "late_days"]


def manager_team_sales(
    dim_manager: DataFrame, versions: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return own sales, team sales and the number of other sellers with sales, per manager, department and quarter.

    Each order is attributed in full to every manager who was in the seller's department on the order date.
    """
    periods = materialize(versions_to_intervals(versions))
    seller_daily_sales = daily_sales(orders).select(
        col("sales_person_id").alias("employee_id"), "day", "sales"
    )
    sales = materialize(
        join_covering_period(seller_daily_sales, periods, "employee_id").select(
            "department_id",
            quarter_start_date("day").alias("quarter_start"),
            "day",
            "employee_id",
            "sales",
        )
    )
    spans = materialize(_manager_spans(dim_manager, periods, sales))
    department_totals = (
        skewed_join(spans, _span_totals(spans, sales), _SPAN_KEY)
        .groupBy(*_MANAGER_QUARTER_KEY)
        .agg(F.sum("sales").alias("sales"), F.sum("sellers").alias("sellers"))
    )
    own_sales = sales.groupBy(
        col("employee_id").alias("manager_id"), *_QUARTER_KEY
    ).agg(F.sum("sales").alias("own"))
    return (
        department_totals.join(own_sales, _MANAGER_QUARTER_KEY, "left")
        .join(_count_sellers_across_spans(spans, sales), _MANAGER_QUARTER_KEY, "left")
        .select(
            *_MANAGER_QUARTER_KEY,
            coalesce_zero("own").alias("own_sales"),
            coalesce_zero(col("sales") - coalesce_zero("own")).alias("team_sales"),
            (
                coalesce("distinct_sellers", "sellers") - isnotnull("own").cast("long")
            ).alias("team_sellers"),
        )
    )


def _manager_spans(
    dim_manager: DataFrame, periods: DataFrame, sales: DataFrame
) -> DataFrame:
    """Split manager assignments at quarter boundaries, keeping only quarters in which the department had sales."""
    assignments = periods.withColumnRenamed("employee_id", "manager_id").join(
        dim_manager, ["manager_id", "department_id"], "left_semi"
    )
    return (
        skewed_join(
            assignments, sales.select(*_QUARTER_KEY).distinct(), "department_id"
        )
        .select(
            *_MANAGER_QUARTER_KEY,
            greatest("start", "quarter_start").alias("first_day"),
            date_sub(least("stop", add_months("quarter_start", 3)), 1).alias(
                "last_day"
            ),
        )
        .where(col("first_day") <= col("last_day"))
    )


def _span_totals(spans: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute department sales and the distinct seller count for each distinct span with sales.

    A seller is counted only on their first sale date in the span, where any previous sale predates the span.
    """
    previous_day = lag("day").over(
        Window.partitionBy(*_QUARTER_KEY, "employee_id").orderBy("day")
    )
    summary = (
        sales.withColumn("previous_day", previous_day)
        .groupBy(*_QUARTER_KEY, "day", "previous_day")
        .agg(F.sum("sales").alias("sales"), count("*").alias("sellers"))
    )
    is_first_in_span = isnull("previous_day") | (col("previous_day") < col("first_day"))
    return (
        spans.select(*_SPAN_KEY)
        .distinct()
        .join(summary, _QUARTER_KEY)
        .where(col("day").between(col("first_day"), col("last_day")))
        .groupBy(*_SPAN_KEY)
        .agg(
            F.sum("sales").alias("sales"),
            F.sum(when(is_first_in_span, col("sellers"))).alias("sellers"),
        )
    )


def _count_sellers_across_spans(spans: DataFrame, sales: DataFrame) -> DataFrame:
    """Count distinct sellers for managers with multiple spans in a quarter, where summing spans could double-count.

    Employees with the same day bitmask are equivalent here, so only distinct bitmasks are joined.
    """
    managers = materialize(
        spans.withColumn(
            "spans", count("*").over(Window.partitionBy(*_MANAGER_QUARTER_KEY))
        )
        .where(col("spans") > 1)
        .withColumn("day", explode(sequence("first_day", "last_day")))
        .groupBy(*_MANAGER_QUARTER_KEY)
        .agg(*_day_bitmask_aggs())
    )
    quarter = struct(*_QUARTER_KEY).alias("quarter")
    day_mask = struct(*_DAY_BITMASK_COLUMNS)
    seller_masks = (
        skewed_join(sales, managers.select(*_QUARTER_KEY).distinct(), _QUARTER_KEY)
        .groupBy(*_QUARTER_KEY, "employee_id")
        .agg(*_day_bitmask_aggs())
        .groupBy(quarter, day_mask.alias("sold"))
        .count()
    )
    manager_masks = managers.select(quarter, day_mask.alias("present")).distinct()
    early_overlap, late_overlap = (
        col("present")[c].bitwiseAND(col("sold")[c]) != 0 for c in _DAY_BITMASK_COLUMNS
    )
    seller_counts = (
        fan_out_join(
            manager_masks, materialize(seller_masks), "quarter", "present", "sold"
        )
        .where(early_overlap | late_overlap)
        .groupBy("quarter", "present")
        .agg(F.sum("count").alias("distinct_sellers"))
        .select("quarter.*", "present.*", "distinct_sellers")
    )
    return skewed_join(
        managers, seller_counts, [*_QUARTER_KEY, *_DAY_BITMASK_COLUMNS]
    ).drop(*_DAY_BITMASK_COLUMNS)


def _day_bitmask_aggs() -> list[Column]:
    offset = "datediff(day, quarter_start)"
    return [
        expr(
            f"bit_or(if({offset} div 64 = {word_index}, shiftleft(1L, {offset} % 64), 0L))"
        ).alias(name)
        for word_index, name in enumerate(_DAY_BITMASK_COLUMNS)
    ]


def run_manager_team_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attribute quarterly department sales to the managers assigned to the department at the time of sale."""
    extracts = Extracts(spark, source_dir)
    managers = preview_table(extracts, DIM_MANAGER)
    return manager_team_sales(
        managers, department_versions(extracts), extracts["sales_order_header"]
    )
