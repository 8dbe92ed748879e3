"""Employee scorecard combining demographics, training, reviews and sales, with one row per employee and year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    sequence,
    when,
    year,
)

from tallyhouse.analytics.courses import get_course_passes
from tallyhouse.analytics.quotas import quota_attainment
from tallyhouse.analytics.reviews import get_latest_reviews
from tallyhouse.analytics.workforce import department_versions, employees
from tallyhouse.functions.dates import DateRange
from tallyhouse.functions.money import MONEY_TOTAL
from tallyhouse.plans.schema import DEFAULT_CALENDAR
from tallyhouse.sources.extracts import Extracts
from tallyhouse.storage.scratch import generate_scratch_path
from tallyhouse.storage.table import save

SCORECARD_TABLE = "employee_scorecard"

_KEY = ["employee_id", "report_year"]


def employee_scorecard(
    extracts: Extracts, calendar: DateRange = DEFAULT_CALENDAR
) -> DataFrame:
    """Return one row per employee for each year in `calendar` in which they had a department assignment.

    `department_id` and `rating` are the latest in the year, and age and tenure are as of 31 December.
    `quota` and `sales_total` cover the periods that start in the year and have a positive quota.
    """

    def group_by_employee_year(df: DataFrame, date_col: str):
        return df.groupBy("employee_id", year(date_col).alias("report_year"))

    reviews = group_by_employee_year(
        get_latest_reviews(extracts["performance_review"]), "day"
    ).agg(count("*").alias("reviews"), max_by("rating", "day").alias("rating"))
    courses = group_by_employee_year(
        get_course_passes(extracts["training_attendance"]), "day"
    ).agg(count_distinct("course_key").alias("courses_passed"))
    periods = quota_attainment(extracts).where(isnotnull("attainment"))
    sales = group_by_employee_year(
        periods.withColumnRenamed("sales_person_id", "employee_id"), "period_start"
    ).agg(
        *(
            F.sum(amount_col).cast(MONEY_TOTAL).alias(amount_col)
            for amount_col in ("quota", "sales_total")
        )
    )
    # Subtracting years is exact because every anniversary has occurred by 31 December.
    age, tenure = (
        col("report_year") - year(date_col) for date_col in ("birth_date", "hire_date")
    )
    return (
        _year_end_departments(department_versions(extracts), calendar)
        .join(employees(extracts), "employee_id")
        .withColumns(
            {"age": when(age >= 0, age), "service_years": when(tenure >= 0, tenure)}
        )
        .select(
            *_KEY, "department_id", "gender", "marital_status", "age", "service_years"
        )
        .join(reviews, _KEY, "left")
        .join(courses, _KEY, "left")
        .join(sales, _KEY, "left")
        .fillna({"reviews": 0, "courses_passed": 0})
    )


def _year_end_departments(versions: DataFrame, calendar: DateRange) -> DataFrame:
    first_year = greatest(year("valid_from"), lit(calendar.first.year))
    last_year = least(year("valid_to"), lit(calendar.last.year))
    return (
        versions.where(first_year <= last_year)
        .withColumn("report_year", explode(sequence(first_year, last_year)))
        .groupBy(*_KEY)
        .agg(max_by("department_id", "valid_from").alias("department_id"))
    )


def run_employee_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and save a yearly scorecard of each employee's demographics, training, reviews and sales against quota."""
    return save(
        employee_scorecard(Extracts(spark, source_dir)),
        generate_scratch_path(spark),
        SCORECARD_TABLE,
    )
