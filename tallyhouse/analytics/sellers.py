"""Seller rankings and commissions, including both online and offline orders."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, year

from tallyhouse.functions.dates import day_of, quarter_start_date
from tallyhouse.functions.money import apply_rate, safe_divide, total
from tallyhouse.operators.ordering import rank_descending
from tallyhouse.sources.extracts import Extracts
from tallyhouse.storage.scratch import materialize


def sellers(extracts: Extracts) -> DataFrame:
    return extracts["sales_person"].withColumnRenamed(
        "business_entity_id", "sales_person_id"
    )


def sales_per_period(orders: DataFrame, period: Column) -> DataFrame:
    """Aggregate `orders` and `sales` by seller ID and the aliased `period` column. Unknown seller IDs are included."""
    return (
        orders.where(isnotnull("sales_person_id"))
        .groupBy("sales_person_id", period)
        .agg(count("*").alias("orders"), total("total_due").alias("sales"))
    )


def daily_sales(orders: DataFrame) -> DataFrame:
    return sales_per_period(orders, day_of("order_date").alias("day"))


def seller_ranking(extracts: Extracts) -> DataFrame:
    """Return each seller's yearly sales with company rank, territory rank and year-over-year growth."""
    prior_year_window = (
        Window.partitionBy("sales_person_id").orderBy("order_year").rangeBetween(-1, -1)
    )
    prior_year_sales = F.max("sales").over(prior_year_window)
    yearly_sales = materialize(
        sales_per_period(
            extracts["sales_order_header"], year("order_date").alias("order_year")
        )
        .join(sellers(extracts), "sales_person_id")
        .select(
            "order_year",
            "sales_person_id",
            "territory_id",
            col("sales").alias("sales_total"),
            safe_divide(col("sales") - prior_year_sales, prior_year_sales).alias(
                "growth"
            ),
        )
    )
    rank_partitions = {
        "company_rank": ["order_year"],
        "territory_rank": ["order_year", "territory_id"],
    }
    return rank_descending(yearly_sales, "sales_total", rank_partitions).select(
        "order_year",
        "sales_person_id",
        "territory_id",
        "sales_total",
        *rank_partitions,
        "growth"
    )


def commissions(extracts: Extracts) -> DataFrame:
    """Compute each seller's quarterly commission at the exact rate and at the two-decimal rate stored in dim_sales."""
    quarterly = sales_per_period(
        extracts["sales_order_header"],
        quarter_start_date("order_date").alias("quarter_start"),
    )
    sales = col("sales")
    rate = col("commission_pct")
    return quarterly.join(sellers(extracts), "sales_person_id").select(
        "sales_person_id",
        "quarter_start",
        sales.alias("sales_total"),
        apply_rate(sales, rate).alias("commission"),
        apply_rate(sales, F.round(rate, 2)).alias("commission_at_stored_rate"),
    )


def run_seller_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank sellers by yearly sales, in their territory and company-wide."""
    return seller_ranking(Extracts(spark, source_dir))


def run_seller_commission(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calculate quarterly commissions at both the exact rate and the rounded rate stored in the warehouse."""
    return commissions(Extracts(spark, source_dir))
