"""Quota attainment based on sales within each quota period. The warehouse only stores all-time sales totals."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    max_by,
    when,
    year,
)

from tallyhouse.analytics.sellers import daily_sales
from tallyhouse.functions.dates import day_of
from tallyhouse.functions.money import coalesce_zero, safe_divide, total
from tallyhouse.functions.text import normalize_code
from tallyhouse.operators.intervals import join_covering_period
from tallyhouse.operators.joins import null_safe_join
from tallyhouse.operators.ordering import exact_median
from tallyhouse.sources.extracts import Extracts
from tallyhouse.storage.scratch import materialize

QUOTA_MONTHS = 3


def quota_periods(quota_history: DataFrame) -> DataFrame:
    """Return one period per seller and quota date, using the latest quota revision on that date.

    A period ends after three months or when the seller's next quota starts, whichever comes first.
    """
    quotas = quota_history.groupBy(
        col("business_entity_id").alias("sales_person_id"),
        day_of("quota_date").alias("start"),
    ).agg(max_by("sales_quota", "quota_date").alias("quota"))
    next_start = lead("start").over(
        Window.partitionBy("sales_person_id").orderBy("start")
    )
    return quotas.withColumn(
        "stop", least(next_start, add_months("start", QUOTA_MONTHS))
    )


def quota_attainment(extracts: Extracts) -> DataFrame:
    """Return order count, sales total and attainment per quota period. Attainment requires a positive quota."""
    periods = quota_periods(extracts["sales_person_quota_history"])
    period_sales = (
        join_covering_period(
            daily_sales(extracts["sales_order_header"]), periods, "sales_person_id"
        )
        .groupBy("sales_person_id", "start")
        .agg(F.sum("orders").alias("orders"), F.sum("sales").alias("sales"))
    )
    sales_total = coalesce_zero("sales")
    return periods.join(period_sales, ["sales_person_id", "start"], "left").select(
        "sales_person_id",
        col("start").alias("period_start"),
        col("stop").alias("period_end"),
        "quota",
        coalesce("orders", lit(0)).alias("orders"),
        sales_total.alias("sales_total"),
        safe_divide(sales_total, col("quota")).alias("attainment"),
    )


def miss_streaks(attainment: DataFrame) -> DataFrame:
    """Return maximal streaks of contiguous periods in which a seller missed a positive quota (gaps and islands)."""
    seller_window = Window.partitionBy("sales_person_id").orderBy("period_start")
    is_contiguous = (
        lag("period_end").over(seller_window).eqNullSafe(col("period_start"))
    )
    return (
        attainment.where((col("quota") > 0) & (col("sales_total") < col("quota")))
        .withColumn("opens_streak", when(~is_contiguous, col("period_start")))
        .withColumn("streak_start", F.max("opens_streak").over(seller_window))
        .groupBy("sales_person_id", "streak_start")
        .agg(
            F.max("period_end").alias("streak_end"),
            count("*").alias("periods"),
            total(col("quota") - col("sales_total")).alias("shortfall"),
        )
    )


def attainment_by_demographics(attainment: DataFrame, employee: DataFrame) -> DataFrame:
    """Aggregate periods with a positive quota separately by gender, marital status and hire year."""
    attrs = {
        "gender": normalize_code("gender"),
        "marital_status": normalize_code("marital_status"),
        "hire_year": year("hire_date").cast("string"),
    }
    sellers = employee.withColumns(attrs).select(
        col("business_entity_id").alias("sales_person_id"), *attrs
    )
    id_cols = ["sales_person_id", "quota", "sales_total", "attainment"]
    periods = materialize(
        attainment.where(isnotnull("attainment"))
        .select(*id_cols)
        .join(sellers, "sales_person_id")
    )
    unpivoted = periods.unpivot(id_cols, list(attrs), "attribute", "member")

    group_keys = ["attribute", "member"]
    totals = unpivoted.groupBy(*group_keys).agg(
        count_distinct("sales_person_id").alias("sellers"),
        count("*").alias("periods"),
        count_if(col("sales_total") >= col("quota")).alias("met_periods"),
        safe_divide(F.sum("sales_total"), F.sum("quota")).alias("attainment"),
    )
    return null_safe_join(
        totals,
        exact_median(unpivoted, "median_attainment", group_keys, "attainment"),
        group_keys,
    )


def run_quota_attainment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each quota with the sales made during its period."""
    return quota_attainment(Extracts(spark, source_dir))


def run_quota_miss_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find streaks of consecutive periods in which a seller missed quota."""
    return miss_streaks(quota_attainment(Extracts(spark, source_dir)))


def run_performance_by_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare quota attainment across gender, marital status and year of hire."""
    extracts = Extracts(spark, source_dir)
    return attainment_by_demographics(quota_attainment(extracts), extracts["employee"])
