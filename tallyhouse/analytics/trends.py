"""Sales trends by product category and sales channel."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, month, when

from tallyhouse.functions.dates import day_of, month_start
from tallyhouse.functions.money import total
from tallyhouse.operators.joins import skewed_join
from tallyhouse.plans.dimensions import dim_date, build_product_catalog
from tallyhouse.plans.schema import DEFAULT_CALENDAR
from tallyhouse.sources.extracts import Extracts


def monthly_category_sales(extracts: Extracts) -> DataFrame:
    """Aggregate quantity and revenue at charged prices by category and month, with YTD and prior-year revenue."""
    order_months = extracts["sales_order_header"].select(
        "sales_order_id", month_start("order_date").alias("order_month")
    )
    monthly_sales = (
        extracts["sales_order_detail"]
        .join(order_months, "sales_order_id")
        .transform(skewed_join, build_product_catalog(extracts), "product_id")
        .groupBy("product_category_id", "order_month")
        .agg(
            F.sum("order_qty").alias("quantity"),
            total(col("order_qty") * col("unit_price")).alias("revenue"),
        )
    )
    year = F.year("order_month")
    month_index = year * 12 + month("order_month")
    prior_year_window = (
        Window.partitionBy("product_category_id")
        .orderBy(month_index)
        .rangeBetween(-12, -12)
    )
    ytd_window = Window.partitionBy("product_category_id", year).orderBy("order_month")
    return monthly_sales.select(
        "*",
        F.sum("revenue").over(ytd_window).alias("year_to_date"),
        F.max("revenue").over(prior_year_window).alias("prior_year_revenue"),
    )


def weekly_channel_sales(orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """Aggregate online and offline order counts and totals by calendar week, including weeks with no orders."""
    channel_filters = {
        "online": col("online_order_flag"),
        "offline": ~col("online_order_flag"),
    }
    daily_sales = orders.groupBy(
        day_of("order_date").alias("full_date_alternate_key")
    ).agg(
        *(
            count_if(condition).alias(f"{channel}_orders")
            for channel, condition in channel_filters.items()
        ),
        *(
            F.sum(when(condition, col("total_due"))).alias(f"{channel}_total")
            for channel, condition in channel_filters.items()
        ),
    )
    return (
        calendar.join(daily_sales, "full_date_alternate_key", "left")
        .groupBy("date_year", col("week_of_month").alias("week_no"))
        .agg(
            count("*").cast("int").alias("days"),
            *(
                coalesce(F.sum(f"{channel}_orders"), lit(0)).alias(f"{channel}_orders")
                for channel in channel_filters
            ),
            *(
                total(f"{channel}_total").alias(f"{channel}_total")
                for channel in channel_filters
            ),
        )
    )


def run_monthly_category_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report monthly revenue per category, with year-to-date and same-month prior-year revenue."""
    return monthly_category_sales(Extracts(spark, source_dir))


def run_weekly_channel_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare online and offline sales for every week of the warehouse calendar."""
    return weekly_channel_sales(
        Extracts(spark, source_dir)["sales_order_header"],
        dim_date(spark, DEFAULT_CALENDAR),
    )
