"""Profile the source extracts to help choose column widths and how long to wait for late-arriving data."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    inline,
    isnull,
    lit,
    struct,
)

from tallyhouse.functions.dates import day_of
from tallyhouse.functions.text import trimmed_length
from tallyhouse.operators.joins import union_all
from tallyhouse.sources.extracts import SCHEMAS, Extracts


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's null count and min/max (or maximum length for strings and arrays) in a single scan."""

    def build_column_profile(column: str, dtype: str) -> Column:
        null_int = lit(None).cast("int")
        if dtype == "string":
            value, length = null_int, trimmed_length(column)
        elif dtype.startswith("array"):
            value, length = null_int, array_size(column)
        else:
            value, length = col(column), null_int
        return struct(
            lit(column).alias("column_name"),
            count("*").alias("row_count"),
            count_if(isnull(column)).alias("nulls"),
            F.min(value).cast("string").alias("smallest"),
            F.max(value).cast("string").alias("largest"),
            F.max(length).alias("max_length"),
        )

    profiles = array(
        *(build_column_profile(column, dtype) for column, dtype in df.dtypes)
    )
    return df.agg(profiles.alias("profiles")).select(inline("profiles"))


def compute_recording_delays(extracts: Extracts) -> DataFrame:
    """Compute the row count and cumulative share per dated extract and delay in days from event to recording.

    Order lines use their order's date, so orphaned lines are excluded. Department assignments use their end
    date, or their start date while still open. A negative delay means that a row was recorded before the event.
    """
    orders_df = extracts["sales_order_header"]
    lines_df = extracts["sales_order_detail"].join(
        orders_df.select("sales_order_id", "order_date"), "sales_order_id"
    )
    event_sources = {
        "sales_order_header": (orders_df, day_of("order_date")),
        "sales_order_detail": (lines_df, day_of("order_date")),
        "sales_person_quota_history": (
            extracts["sales_person_quota_history"],
            day_of("quota_date"),
        ),
        "employee_department_history": (
            extracts["employee_department_history"],
            coalesce("end_date", "start_date"),
        ),
    }
    delays_df = union_all(
        df.select(
            lit(name).alias("table_name"),
            datediff(day_of("modified_date"), event_date).alias("delay_days"),
        )
        for name, (df, event_date) in event_sources.items()
    )
    table_window = Window.partitionBy("table_name")
    cumulative_share = F.sum("row_count").over(
        table_window.orderBy("delay_days")
    ) / F.sum("row_count").over(table_window)
    counts_df = delays_df.groupBy("table_name", "delay_days").agg(
        count("*").alias("row_count")
    )
    return counts_df.withColumn("share_recorded", cumulative_share)


def run_profile_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the null count, value range and maximum length of every column in every extract."""
    extracts = Extracts(spark, source_dir)
    return union_all(
        profile_columns(extracts[name]).select(lit(name).alias("table_name"), "*")
        for name in SCHEMAS
    )


def run_recording_delays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the distribution of days between event date and recording date for each dated extract."""
    return compute_recording_delays(Extracts(spark, source_dir))
