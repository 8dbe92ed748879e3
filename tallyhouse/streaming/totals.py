"""Streaming aggregates per seller, job role and day. No watermark is used, so late data is never dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, isnotnull, isnull, lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import BooleanType, DateType, LongType, StringType

from tallyhouse.functions.dates import day_of
from tallyhouse.functions.money import CENTS, MONEY_TOTAL, coalesce_zero
from tallyhouse.functions.text import normalize_text
from tallyhouse.incremental.batches import add_to_totals, is_applied, merge
from tallyhouse.operators.constraints import conform_to_schema
from tallyhouse.plans.dimensions import assignments
from tallyhouse.sources.extracts import Extracts
from tallyhouse.storage.scratch import generate_scratch_path
from tallyhouse.storage.spec import TableSpec
from tallyhouse.storage.table import StoredTable
from tallyhouse.streaming.feeds import batch_writer, replay

SELLER_TOTALS = TableSpec(
    "seller_totals",
    {
        "sales_person_id": LongType(),
        "orders": LongType(),
        "current_total_sales": CENTS,
        "last_order_day": DateType(),
    },
    key=("sales_person_id",),
)
JOB_ROLE_COUNTS = TableSpec(
    "job_role_counts",
    {
        "department_id": LongType(),
        "title_key": StringType(),
        "employee_count": LongType(),
        "open_count": LongType(),
    },
    key=("department_id", "title_key"),
)
DAILY_ORDERS = TableSpec(
    "daily_orders",
    {
        "order_day": DateType(),
        "online_order_flag": BooleanType(),
        "orders": LongType(),
        "total_due": MONEY_TOTAL,
    },
    key=("order_day", "online_order_flag"),
)
LATE_ORDERS_TABLE = "late_orders"
ALLOWED_LATENESS_DAYS = 7


def seller_totals_writer(
    orders: DataFrame, extracts: Extracts, target_dir: str
) -> DataStreamWriter:
    """Return a writer that upserts each known seller's order count, total and last order day into `seller_totals`.

    The streaming state holds one exact all-time total per seller; only the stored value is rounded.
    """
    table = StoredTable(extracts.spark, target_dir, SELLER_TOTALS).create()
    sellers = extracts["sales_person"].select(
        col("business_entity_id").alias("sales_person_id")
    )
    totals = (
        orders.where(isnotnull("sales_person_id"))
        .groupBy("sales_person_id")
        .agg(
            count("*").alias("orders"),
            F.sum("total_due").alias("current_total_sales"),
            F.max(day_of("order_date")).alias("last_order_day"),
        )
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not is_applied(table, batch_id):
            updates = conform_to_schema(
                batch_df.join(sellers, "sales_person_id", "left_semi"), SELLER_TOTALS
            )
            merge(table, updates, SELLER_TOTALS.key, batch_id)

    return batch_writer(totals, table, process_batch)


def job_role_counts_writer(
    history: DataFrame, extracts: Extracts, target_dir: str
) -> DataStreamWriter:
    """Return a writer that maintains total and open assignment counts per department and title in `job_role_counts`."""
    table = StoredTable(extracts.spark, target_dir, JOB_ROLE_COUNTS).create()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not is_applied(table, batch_id):
            increments = assignments(
                extracts.replacing(employee_department_history=batch_df)
            ).select(
                "department_id",
                normalize_text("job_title").alias("title_key"),
                lit(1).alias("employee_count"),
                isnull("end_date").cast("int").alias("open_count"),
            )
            add_to_totals(table, increments, batch_id)

    return batch_writer(history, table, process_batch)


def daily_orders_writer(orders: DataFrame, target_dir: str) -> DataStreamWriter:
    """Return a writer that maintains order counts and revenue per day and channel in `daily_orders`.

    Orders recorded more than a week after their order date are routed to `late_orders` instead. Lateness
    is computed per row rather than from a watermark, so the result doesn't depend on micro-batch boundaries.
    """
    spark = orders.sparkSession
    daily_table = StoredTable(spark, target_dir, DAILY_ORDERS).create()
    late_table = StoredTable(
        spark, target_dir, TableSpec.from_schema(LATE_ORDERS_TABLE, orders.schema)
    ).create()
    is_late = (
        datediff(day_of("modified_date"), day_of("order_date")) > ALLOWED_LATENESS_DAYS
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not is_applied(late_table, batch_id):
            late_table.append(batch_df.where(is_late), batch_no=batch_id)
        if not is_applied(daily_table, batch_id):
            increments = batch_df.where(~is_late).select(
                day_of("order_date").alias("order_day"),
                "online_order_flag",
                lit(1).alias("orders"),
                coalesce_zero("total_due").alias("total_due"),
            )
            add_to_totals(daily_table, increments, batch_id)

    return batch_writer(orders, daily_table, process_batch)


def run_stream_seller_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay all orders as a stream, with restarts, and return each seller's all-time total."""
    extracts = Extracts(spark, source_dir)
    target_dir = generate_scratch_path(spark)
    replay(
        extracts,
        ["sales_order_header"],
        lambda orders: seller_totals_writer(orders, extracts, target_dir),
    )
    return StoredTable(spark, target_dir, SELLER_TOTALS).read()


def run_stream_job_role_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay all department history as a stream, with restarts, and return counts per department and job title."""
    extracts = Extracts(spark, source_dir)
    target_dir = generate_scratch_path(spark)
    replay(
        extracts,
        ["employee_department_history"],
        lambda df: job_role_counts_writer(df, extracts, target_dir),
    )
    return StoredTable(spark, target_dir, JOB_ROLE_COUNTS).read()


def run_stream_daily_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay all orders as a stream, with restarts, and return daily totals per channel, excluding late orders."""
    target_dir = generate_scratch_path(spark)
    replay(
        Extracts(spark, source_dir),
        ["sales_order_header"],
        lambda orders: daily_orders_writer(orders, target_dir),
    )
    return StoredTable(spark, target_dir, DAILY_ORDERS).read()
