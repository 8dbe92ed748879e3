"""Data quality checks on the source extracts, for issues that the loads would not report."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    shiftright,
    when,
)

from tallyhouse.functions.money import MONEY_TOTAL, total
from tallyhouse.operators.constraints import (
    find_primary_key_violations,
    find_foreign_key_violations,
)
from tallyhouse.operators.intervals import to_interval, count_active_periods
from tallyhouse.operators.joins import union_all
from tallyhouse.sources.extracts import KEYED_EXTRACTS, Extracts


class SourceForeignKey(NamedTuple):
    """A foreign key from a child column to the first column of the parent extract."""

    child_table: str
    child_column: str
    parent_table: str


SOURCE_FOREIGN_KEYS = (
    SourceForeignKey("employee", "business_entity_id", "person"),
    SourceForeignKey("employee_department_history", "business_entity_id", "employee"),
    SourceForeignKey("employee_department_history", "department_id", "department"),
    SourceForeignKey("sales_person", "business_entity_id", "employee"),
    SourceForeignKey(
        "sales_person_quota_history", "business_entity_id", "sales_person"
    ),
    SourceForeignKey("sales_order_header", "customer_id", "sales_customer"),
    SourceForeignKey("sales_order_header", "sales_person_id", "sales_person"),
    SourceForeignKey("sales_order_detail", "sales_order_id", "sales_order_header"),
    SourceForeignKey("sales_order_detail", "product_id", "product"),
    SourceForeignKey("product", "product_subcategory_id", "product_subcategory"),
)

# Source amounts that the warehouse stores with two decimal places instead of four.
ROUNDED_AMOUNT_COLUMNS = (
    ("sales_person", "commission_pct"),
    ("sales_person", "sales_last_year"),
    ("sales_person_quota_history", "sales_quota"),
    ("sales_order_header", "total_due"),
    ("product", "list_price"),
)


def id_faults(extracts: Extracts) -> DataFrame:
    """Count the null or duplicate primary keys, and the affected rows, in each keyed extract."""
    return union_all(
        find_primary_key_violations(extracts[name], extracts[name].columns[:1]).agg(
            lit(name).alias("table_name"),
            F.count("*").alias("bad_ids"),
            coalesce(F.sum("candidate_rows"), lit(0)).alias("affected_rows"),
        )
        for name in KEYED_EXTRACTS
    )


def find_orphaned_keys(extracts: Extracts) -> DataFrame:
    """Return one row per foreign key and orphaned value. The joins in the loads silently drop orphaned rows."""

    def check_foreign_key(foreign_key: SourceForeignKey) -> DataFrame:
        parent_df = extracts[foreign_key.parent_table]
        orphans_df = find_foreign_key_violations(
            extracts[foreign_key.child_table],
            [foreign_key.child_column],
            parent_df,
            parent_df.columns[:1],
        )
        label_columns = [
            lit(value).alias(name) for name, value in foreign_key._asdict().items()
        ]
        return orphans_df.select(
            *label_columns,
            col(foreign_key.child_column).alias("missing_id"),
            "child_rows",
        )

    return union_all(map(check_foreign_key, SOURCE_FOREIGN_KEYS))


def measure_rounding_impact(extracts: Extracts) -> DataFrame:
    """Report how many values in each amount column change when rounded to cents, and the total difference."""

    def measure_column(table: str, column: str) -> DataFrame:
        rounding_error = F.round(column, 2) - col(column)
        return extracts[table].agg(
            lit(f"{table}.{column}").alias("source_column"),
            F.count(column).alias("filled_values"),
            count_if(rounding_error != 0).alias("changed_values"),
            total(rounding_error).alias("net_change"),
            total(F.abs(rounding_error)).alias("absolute_change"),
        )

    return union_all(
        measure_column(table, column) for table, column in ROUNDED_AMOUNT_COLUMNS
    )


def find_assignment_anomalies(history_df: DataFrame) -> DataFrame:
    """Return employees whose department history has duplicates, reversed periods, overlaps or gaps."""
    periods_df = history_df.groupBy(
        "business_entity_id", "department_id", *to_interval("start_date", "end_date")
    ).count()
    is_reversed = coalesce(col("stop") <= col("start"), lit(False))
    period_stats_df = periods_df.select(
        "business_entity_id",
        (col("count") - 1).alias("repeats"),
        is_reversed.cast("long").alias("reversals"),
    )

    # A new period overlaps every period that is already active and every other one starting that day.
    starts = col("starts")
    already_active = col("open") - col("starts")
    daily_stats_df = count_active_periods(
        periods_df.where(~is_reversed), "business_entity_id"
    ).select(
        "business_entity_id",
        (starts * already_active + shiftright(starts * (starts - 1), 1)).alias(
            "overlaps"
        ),
        when(col("open") == 0, col("day")).alias("uncovered_from"),
        "day",
    )
    # Uncovered days after the last period don't count as a gap.
    has_left = F.max("uncovered_from") == F.max("day")
    anomaly_counts = {
        "repeated_rows": F.sum("repeats"),
        "reversed_periods": F.sum("reversals"),
        "overlapping_pairs": coalesce(F.sum("overlaps"), lit(0)),
        "gaps": F.count("uncovered_from") - when(has_left, 1).otherwise(0),
    }
    return (
        period_stats_df.unionByName(daily_stats_df, allowMissingColumns=True)
        .groupBy("business_entity_id")
        .agg(*(count.alias(name) for name, count in anomaly_counts.items()))
        .where(greatest(*anomaly_counts) > 0)
    )


def find_order_total_mismatches(orders_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Return orders whose total, excluding tax and freight, doesn't exactly match the sum of their lines."""
    charges = coalesce("tax_amt", lit(0)) + coalesce("freight", lit(0))
    headers_df = orders_df.select(
        "sales_order_id",
        lit(True).alias("has_header"),
        (col("total_due") - charges).cast(MONEY_TOTAL).alias("header_amount"),
    )
    line_totals_df = lines_df.groupBy("sales_order_id").agg(
        F.sum(col("order_qty") * col("unit_price"))
        .cast(MONEY_TOTAL)
        .alias("line_amount"),
        F.count("*").alias("line_count"),
        F.count("unit_price").alias("priced_lines"),
    )
    mismatch_reason = (
        when(isnull("has_header"), "no_header")
        .when(isnull("line_count"), "no_lines")
        .when(
            isnull("header_amount") | (col("priced_lines") < col("line_count")),
            "missing_amount",
        )
        .when(col("header_amount") != col("line_amount"), "differs")
    )
    return (
        headers_df.join(line_totals_df, "sales_order_id", "full")
        .select(
            "sales_order_id",
            mismatch_reason.alias("problem"),
            "header_amount",
            "line_amount",
            "line_count",
        )
        .where(isnotnull("problem"))
        .fillna({"line_count": 0})
    )


def run_check_source_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check that the primary keys the loads rely on are unique and non-null."""
    return id_faults(Extracts(spark, source_dir))


def run_check_source_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find orphaned foreign key values in the extracts."""
    return find_orphaned_keys(Extracts(spark, source_dir))


def run_check_money_rounding(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure the impact of rounding source amounts to two decimal places."""
    return measure_rounding_impact(Extracts(spark, source_dir))


def run_check_assignment_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the duplicates, reversed periods, overlaps and gaps in each employee's department history."""
    return find_assignment_anomalies(
        Extracts(spark, source_dir)["employee_department_history"]
    )


def run_reconcile_order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile order totals, which the warehouse reports as sales, against their order lines."""
    extracts = Extracts(spark, source_dir)
    return find_order_total_mismatches(
        extracts["sales_order_header"], extracts["sales_order_detail"]
    )
