"""Append-only loads for the product sales, training and date dimensions. Existing rows are never updated."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, year
from pyspark.sql.types import BooleanType, IntegerType

from tallyhouse.functions.dates import DateRange
from tallyhouse.incremental.batches import INCREMENT_START, in_range_of, is_applied
from tallyhouse.operators.constraints import validate_constraints
from tallyhouse.operators.joins import union_all
from tallyhouse.plans import dimensions
from tallyhouse.plans.schema import (
    DEFAULT_CALENDAR,
    DIM_DATE,
    DIM_PRODUCT_SALES,
    DIM_TRAINING,
)
from tallyhouse.sources.extracts import Extracts
from tallyhouse.storage.scratch import generate_scratch_path
from tallyhouse.storage.table import StoredTable

# Each spec extends a dimension with an audit column that records when a row was added.
BATCHED_PRODUCT_SALES = DIM_PRODUCT_SALES.adding(batch_no=IntegerType())
BATCHED_TRAINING = DIM_TRAINING.adding(batch_no=IntegerType())
EXTENDED_DATE = DIM_DATE.adding(added=BooleanType())

LINE_BATCH_STARTS = (date(2013, 1, 1), INCREMENT_START)


def append_product_sales(
    table: StoredTable, extracts: Extracts, order_lines: DataFrame, batch_no: int
) -> None:
    """Append a batch of order lines, rejecting keys that are duplicated in the batch or already in the table."""
    if is_applied(table, batch_no):
        return
    order_id_filter = in_range_of(order_lines, "sales_order_id")
    orders = extracts["sales_order_header"].where(order_id_filter)
    batch_extracts = extracts.replacing(
        sales_order_detail=order_lines, sales_order_header=orders
    )
    candidates = dimensions.dim_product_sales(batch_extracts).withColumn(
        "batch_no", lit(batch_no)
    )
    table.append(
        validate_constraints(
            candidates, table.spec, stored=table.read().where(order_id_filter)
        ),
        batch_no=batch_no,
    )


def extend_training(
    table: StoredTable, extracts: Extracts, department_history: DataFrame, batch_no: int
) -> None:
    """Append a course for each new assignment, continuing from the highest id allocated so far.

    Rejected courses still consume an id.
    """
    if is_applied(table, batch_no):
        return
    last_id = table.notes().get("last_id") or _max_training_id(table.screened())
    courses = dimensions.dim_training(
        extracts.replacing(employee_department_history=department_history),
        first_id=last_id + 1,
    )
    existing_df = table.read().where(col("training_id") > last_id)
    validated_df = validate_constraints(
        courses.withColumn("batch_no", lit(batch_no)), table.spec, stored=existing_df
    )
    table.append(
        validated_df, batch_no=batch_no, last_id=max(last_id, _max_training_id(courses))
    )


def extend_calendar(table: StoredTable, extracts: Extracts) -> None:
    """Append missing dates so that the date dimension spans whole years covering every quota and order date."""
    existing_df = table.read()
    date_sources = {
        "full_date_alternate_key": existing_df,
        "quota_date": extracts["sales_person_quota_history"],
        "order_date": extracts["sales_order_header"],
    }
    years = union_all(
        df.select(year(date_col).alias("year")) for date_col, df in date_sources.items()
    )
    first_year, last_year = years.agg(F.min("year"), F.max("year")).first()
    if first_year is None:
        return
    required_dates = dimensions.dim_date(
        table.spark, DateRange.years(first_year, last_year)
    )
    missing_dates = required_dates.join(
        existing_df, "full_date_alternate_key", "left_anti"
    )
    if not missing_dates.isEmpty():
        table.append(
            validate_constraints(
                missing_dates.withColumn("added", lit(True)), table.spec
            )
        )


def _max_training_id(courses: DataFrame) -> int:
    return courses.agg(F.max("training_id")).first()[0] or 0


def run_append_product_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the product sales dimension from three batches of order lines, split by the date they were recorded."""
    extracts = Extracts(spark, source_dir)
    table = StoredTable(
        spark, generate_scratch_path(spark), BATCHED_PRODUCT_SALES
    ).create()
    for batch_no, batch in enumerate(extracts.increments(*LINE_BATCH_STARTS), start=1):
        append_product_sales(table, extracts, batch["sales_order_detail"], batch_no)
    return table.read()


def run_extend_dim_training(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the training dimension, then append courses for later assignments while keeping existing ids stable."""
    extracts = Extracts(spark, source_dir)
    table = StoredTable(spark, generate_scratch_path(spark), BATCHED_TRAINING).create()
    for batch_no, batch in enumerate(extracts.increments(INCREMENT_START), start=1):
        extend_training(table, extracts, batch["employee_department_history"], batch_no)
    return table.read()


def run_extend_dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the default calendar, then append any additional years needed to cover quotas and orders."""
    table = StoredTable(spark, generate_scratch_path(spark), EXTENDED_DATE)
    table.replace(
        validate_constraints(
            dimensions.dim_date(spark, DEFAULT_CALENDAR).withColumn(
                "added", lit(False)
            ),
            table.spec,
        )
    )
    extend_calendar(table, Extracts(spark, source_dir))
    return table.read()
