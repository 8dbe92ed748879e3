"""Performance review analytics: ratings by department, by reviewing manager, and before and after training."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    lead,
    lit,
    struct,
    when,
    year,
)

from tallyhouse.analytics.courses import get_course_passes
from tallyhouse.analytics.workforce import department_versions, versions_to_intervals
from tallyhouse.functions.text import full_name
from tallyhouse.operators.intervals import join_covering_period
from tallyhouse.operators.joins import skewed_join, union_all
from tallyhouse.sources.extracts import Extracts
from tallyhouse.storage.scratch import materialize

# Valid rating range, followed by the inclusive thresholds for low and high ratings.
WORST_RATING, BEST_RATING = 1, 5
LOW_RATING, HIGH_RATING = 2, 4
RECENT_TRAINING_MONTHS = 12


def get_latest_reviews(reviews: DataFrame) -> DataFrame:
    """Deduplicate reviews to one row per employee and review `day`, with its `manager_id` and `rating`.

    Corrections supersede earlier rows: the latest `modified_date` is kept, with ties broken by highest
    `review_id`. The review is dropped if that row's rating is outside the valid range.
    """
    latest_revision = F.max(
        struct("modified_date", "review_id", "manager_id", "rating")
    ).alias("standing")
    return (
        reviews.groupBy("employee_id", col("review_date").alias("day"))
        .agg(latest_revision)
        .select("employee_id", "day", "standing.manager_id", "standing.rating")
        .where(col("rating").between(WORST_RATING, BEST_RATING))
    )


def review_analysis(extracts: Extracts) -> DataFrame:
    """Aggregate ratings by department, manager and training. Each `breakdown` counts every valid review once.

    'department' is the employee's department as of the review date and 'manager' is the reviewer; reviews
    where these are unknown are grouped under a null `member_id`. For 'training', `member_id` is 1 if the
    employee passed a course in the twelve months before the review, and 0 otherwise.
    """
    reviews = get_latest_reviews(extracts["performance_review"])
    enriched_reviews = materialize(
        _with_last_pass(reviews, extracts["training_attendance"])
    )
    review_departments = join_covering_period(
        enriched_reviews.select("employee_id", "day"),
        versions_to_intervals(department_versions(extracts)),
        "employee_id",
    ).join(extracts["department"], "department_id")
    manager_names = extracts["person"].select(
        col("business_entity_id").alias("manager_id"),
        full_name("first_name", "last_name").alias("manager_name"),
    )
    trained = coalesce(
        col("last_pass") >= add_months("day", -RECENT_TRAINING_MONTHS), lit(False)
    )
    breakdown_members = array(
        _breakdown_member_struct(
            "department", col("department_id"), col("department_name")
        ),
        _breakdown_member_struct("manager", col("manager_id"), col("manager_name")),
        _breakdown_member_struct(
            "training",
            trained.cast("long"),
            when(trained, "trained").otherwise("untrained"),
        ),
    )
    return (
        skewed_join(
            enriched_reviews, review_departments, ["employee_id", "day"], "left"
        )
        .join(manager_names, "manager_id", "left")
        .select(inline(breakdown_members), "employee_id", "rating")
        .groupBy("breakdown", "member_id", "member_name")
        .agg(
            count("*").alias("reviews"),
            count_distinct("employee_id").alias("employees"),
            avg("rating").alias("mean_rating"),
            count_if(col("rating") <= LOW_RATING).alias("low_ratings"),
            count_if(col("rating") >= HIGH_RATING).alias("high_ratings"),
        )
    )


def _with_last_pass(reviews: DataFrame, attendance: DataFrame) -> DataFrame:
    """Add `last_pass`, the date of the employee's most recent course pass before each review."""
    pass_dates = (
        get_course_passes(attendance)
        .select("employee_id", "day", col("day").alias("last_pass"))
        .distinct()
    )
    running_window = Window.partitionBy("employee_id").orderBy("day", "last_pass")
    timeline = union_all([reviews, pass_dates], fill_missing=True)
    return timeline.withColumn(
        "last_pass", F.max("last_pass").over(running_window)
    ).where(isnotnull("rating"))


def _breakdown_member_struct(
    breakdown: str, member_id: Column, member_name: Column
) -> Column:
    return struct(
        lit(breakdown).alias("breakdown"),
        member_id.alias("member_id"),
        member_name.alias("member_name"),
    )


def training_effect(reviews: DataFrame, attendance: DataFrame) -> DataFrame:
    """Compare ratings before and after passing each course against a control group that passed no course.

    Consecutive reviews of an employee form a pair. Its matched controls are pairs with no course pass, the
    same initial rating and the same end year; pairs without controls are excluded. A `lift` above 1 means
    higher follow-up ratings than the controls. This measures correlation, not causation.
    """
    window = Window.partitionBy("employee_id").orderBy("day")
    pairs = materialize(
        get_latest_reviews(reviews)
        .withColumns(
            {"stop": lead("day").over(window), "after": lead("rating").over(window)}
        )
        .where(isnotnull("stop"))
        .select(
            "employee_id",
            col("day").alias("start"),
            "stop",
            "rating",
            "after",
            year("stop").alias("year"),
        )
    )
    passes = get_course_passes(attendance)
    # Join on distinct pass dates so that an employee's window partition doesn't grow with their course count.
    treated = materialize(
        join_covering_period(
            passes.select("employee_id", "day").distinct(), pairs, "employee_id"
        )
    )
    controls = (
        pairs.join(treated, ["employee_id", "start"], "left_anti")
        .groupBy("rating", "year")
        .agg(avg("after").alias("expected"))
    )
    return (
        passes.join(treated, ["employee_id", "day"])
        .drop("day")
        .distinct()
        .transform(skewed_join, controls, ["rating", "year"])
        .groupBy("course_key")
        .agg(
            count("*").alias("review_pairs"),
            avg("rating").alias("mean_before"),
            avg("after").alias("mean_after"),
            avg("expected").alias("expected_after"),
        )
        .withColumn("lift", col("mean_after") / col("expected_after"))
    )


def run_performance_review_analysis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise performance review ratings by department, manager and recent training."""
    return review_analysis(Extracts(spark, source_dir))


def run_training_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure the rating lift after each course relative to equally rated employees who passed no course."""
    extracts = Extracts(spark, source_dir)
    return training_effect(
        extracts["performance_review"], extracts["training_attendance"]
    )
