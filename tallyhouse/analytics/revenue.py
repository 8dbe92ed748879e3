"""Product-level revenue. The internet sales fact can't provide this, as it stores list prices and order totals."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    isnotnull,
    lit,
    when,
)

from tallyhouse.functions.dates import quarter_start_date
from tallyhouse.functions.money import CENTS, safe_divide, total
from tallyhouse.operators.joins import skewed_join
from tallyhouse.plans.dimensions import build_product_catalog
from tallyhouse.sources.extracts import Extracts
from tallyhouse.storage.scratch import materialize


def allocate_order_totals(orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Allocate each order's total across its products so that the allocations reconcile to the cent.

    Allocations are pro rata by each product's line value (floored at zero), or equal if no value is positive.
    They are truncated to whole cents, and the remainder goes to the highest-value product (lowest ID on ties).
    """
    product_value = greatest(total(col("order_qty") * col("unit_price")), lit(0))
    order_products = order_lines.groupBy("sales_order_id", "product_id").agg(
        product_value.alias("value")
    )
    order_totals = (
        order_products.groupBy("sales_order_id")
        .agg(
            F.sum("value").alias("order_value"),
            F.max("value").alias("top_value"),
            count("*").alias("products"),
        )
        .join(orders.where(isnotnull("total_due")), "sales_order_id")
        .withColumn("order_cents", (F.round("total_due", 2) * 100).cast("long"))
    )
    base_cents = expr(
        "if(order_value > 0, order_cents * value div order_value, order_cents div products)"
    )
    allocations = materialize(
        skewed_join(order_products, order_totals, "sales_order_id").select(
            "sales_order_id",
            "product_id",
            "order_cents",
            base_cents.alias("cents"),
            when(col("value") == col("top_value"), col("product_id")).alias(
                "top_product"
            ),
        )
    )
    remainders = allocations.groupBy("sales_order_id").agg(
        F.min("top_product").alias("product_id"),
        (F.max("order_cents") - F.sum("cents")).alias("leftover"),
    )
    allocated_total = (col("cents") + coalesce("leftover", lit(0))) * lit(
        Decimal("0.01")
    )
    return allocations.join(
        remainders, ["sales_order_id", "product_id"], "left"
    ).select(
        "sales_order_id",
        "product_id",
        allocated_total.cast(CENTS).alias("allocated_total"),
    )


def price_realisation(extracts: Extracts) -> DataFrame:
    """Compare revenue with list value by category, quarter and channel. Lines missing either price are excluded."""
    orders = extracts["sales_order_header"].select(
        "sales_order_id",
        quarter_start_date("order_date").alias("quarter_start"),
        "online_order_flag",
    )
    list_value = total(col("order_qty") * col("list_price"))
    revenue = total(col("order_qty") * col("unit_price"))
    return (
        extracts["sales_order_detail"]
        .join(orders, "sales_order_id")
        .transform(skewed_join, build_product_catalog(extracts), "product_id")
        .where(isnotnull("unit_price") & isnotnull("list_price"))
        .groupBy("product_category_id", "quarter_start", "online_order_flag")
        .agg(
            count("*").alias("line_count"),
            count_if(col("unit_price") < col("standard_cost")).alias(
                "lines_below_cost"
            ),
            list_value.alias("list_value"),
            revenue.alias("revenue"),
            safe_divide(revenue, list_value).alias("realisation"),
        )
    )


def run_allocate_order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allocate each order's total, including tax and freight, to additive per-product amounts."""
    extracts = Extracts(spark, source_dir)
    return allocate_order_totals(
        extracts["sales_order_header"], extracts["sales_order_detail"]
    )


def run_price_realisation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report revenue as a share of list value, and the number of lines sold below cost, by category and channel."""
    return price_realisation(Extracts(spark, source_dir))
