"""Course analytics based on attendance records rather than the courses derived in the training dimension."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    min_by,
    when,
    year,
)

from tallyhouse.functions.text import normalize_text
from tallyhouse.operators.joins import null_safe_join
from tallyhouse.operators.ordering import exact_median
from tallyhouse.sources.extracts import Extracts
from tallyhouse.storage.scratch import materialize

PASSED = "passed"


def is_valid_pass() -> Column:
    """Check that `result` is 'passed' (ignoring case and trailing spaces) and `end_date` is not before `start_date`."""
    return (normalize_text("result") == PASSED) & (col("end_date") >= col("start_date"))


def get_course_passes(attendance: DataFrame) -> DataFrame:
    """Return distinct passes by employee, `course_key` and completion `day`. A null course is a separate course."""
    passes = attendance.where(is_valid_pass()).withColumnRenamed("end_date", "day")
    return passes.select(
        "employee_id", normalize_text("course").alias("course_key"), "day"
    ).distinct()


def course_completion(attendance: DataFrame) -> DataFrame:
    """Aggregate learners, attempts, passes and median days to pass by course and year of first attempt.

    Rows with the same learner, course and start date count as a single attempt.
    """
    learners = materialize(
        attendance.groupBy(
            "employee_id", normalize_text("course").alias("course_key"), "start_date"
        )
        .agg(F.min(when(is_valid_pass(), col("end_date"))).alias("passed_on"))
        .groupBy("employee_id", "course_key")
        .agg(
            year(F.min("start_date")).alias("start_year"),
            count("*").alias("attempts"),
            min_by(isnotnull("passed_on"), "start_date").alias("passed_first"),
            datediff(F.min("passed_on"), F.min("start_date")).alias("days_to_pass"),
        )
    )
    keys = ["course_key", "start_year"]
    totals = learners.groupBy(*keys).agg(
        count("*").alias("learners"),
        F.sum("attempts").alias("attempts"),
        count_if("passed_first").alias("passed_first"),
        count("days_to_pass").alias("passed_ever"),
    )
    return null_safe_join(
        totals,
        exact_median(learners, "median_days_to_pass", keys, "days_to_pass"),
        keys,
        "left",
    )


def run_course_completion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report pass counts, attempts and time to pass for each course."""
    return course_completion(Extracts(spark, source_dir)["training_attendance"])
