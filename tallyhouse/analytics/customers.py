"""Customer analytics: RFM scoring, cohort retention and household grouping."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, first, unix_date

from tallyhouse.functions.dates import day_of, month_start, calendar_months_between
from tallyhouse.functions.money import total
from tallyhouse.operators.components import group_by_shared_values
from tallyhouse.operators.joins import skewed_join
from tallyhouse.operators.ordering import add_quantile_scores
from tallyhouse.sources.extracts import Extracts

SCORE_LEVELS = 5


def purchase_history(extracts: Extracts) -> DataFrame:
    """Return the last order date, order count and total spend for each known customer with at least one order."""
    return (
        extracts["sales_order_header"]
        .groupBy("customer_id")
        .agg(
            F.max(day_of("order_date")).alias("last_order_day"),
            count("*").alias("orders"),
            total("total_due").alias("total_due"),
        )
        .join(extracts["sales_customer"].select("customer_id"), "customer_id")
    )


def customer_value(extracts: Extracts) -> DataFrame:
    """Assign RFM quintile scores (1 to 5) to each customer with orders. Ties get the same score."""
    rfm_measures = {
        "recency_score": unix_date("last_order_day"),
        "frequency_score": col("orders"),
        "value_score": col("total_due"),
    }
    return add_quantile_scores(purchase_history(extracts), rfm_measures, SCORE_LEVELS)


def customer_cohorts(orders: DataFrame) -> DataFrame:
    """Compute online customer retention by cohort (month of first online order) and months elapsed."""
    monthly_activity = (
        orders.where("online_order_flag")
        .groupBy("customer_id", month_start("order_date").alias("month"))
        .agg(count("*").alias("orders"), F.sum("total_due").alias("total_due"))
    )
    cohort_metrics = (
        monthly_activity.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_month",
            calendar_months_between("cohort_month", "month").alias("months_since"),
        )
        .agg(
            count("*").alias("customers"),
            F.sum("orders").alias("orders"),
            total("total_due").alias("total_due"),
        )
    )
    cohort_size = first("customers").over(
        Window.partitionBy("cohort_month").orderBy("months_since")
    )
    return cohort_metrics.withColumn("retention", col("customers") / cohort_size)


def households(extracts: Extracts) -> DataFrame:
    """Return each customer's household (connected component over shared addresses) with its size and total spend."""
    customers = extracts["sales_customer"].select("customer_id")
    addresses = extracts["business_entity_address"].withColumnRenamed(
        "business_entity_id", "customer_id"
    )
    roots = group_by_shared_values(
        addresses.join(customers, "customer_id"),
        member="customer_id",
        shared="address_id",
    )
    members = customers.join(roots, "customer_id", "left").select(
        "customer_id", coalesce("root", "customer_id").alias("household_id")
    )
    customer_spend = (
        extracts["sales_order_header"]
        .groupBy("customer_id")
        .agg(F.sum("total_due").alias("spent"))
    )
    household_totals = (
        members.join(customer_spend, "customer_id", "left")
        .groupBy("household_id")
        .agg(
            count("*").alias("household_size"), total("spent").alias("household_total")
        )
    )
    return skewed_join(members, household_totals, "household_id").select(
        "customer_id", *household_totals.columns
    )


def run_customer_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each customer with orders on recency, frequency and monetary value (RFM)."""
    return customer_value(Extracts(spark, source_dir))


def run_customer_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report monthly retention of online customers by first-order cohort."""
    return customer_cohorts(Extracts(spark, source_dir)["sales_order_header"])


def run_customer_households(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group customers linked directly or transitively by shared addresses into households and total their orders."""
    return households(Extracts(spark, source_dir))
