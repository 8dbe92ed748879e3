"""Tests for review and course analytics against hand-computed results. Ratings and course results are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tallyhouse.analytics.courses import run_course_completion
from tallyhouse.analytics.reviews import (
    run_performance_review_analysis,
    run_training_effect,
)
from tallyhouse.analytics.scorecard import run_employee_scorecard
from tests.comparison import assert_rows
from tests.samples import build_small_company, write_extracts

FIRST = date(2011, 12, 1)
SECOND = date(2012, 12, 1)
EARLY = datetime(2013, 1, 1)
LATE = datetime(2013, 2, 1)


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    reviews = [
        (10, 4, FIRST, 1, 3, EARLY),
        (11, 4, SECOND, 1, 2, EARLY),
        (9, 4, SECOND, 1, 5, LATE),
        (20, 5, FIRST, 4, 3, EARLY),
        (21, 5, SECOND, 4, 1, EARLY),
        (22, 5, SECOND, 4, 2, EARLY),
        (30, 6, FIRST, None, 1, EARLY),
        (31, 6, date(2012, 6, 1), None, 9, EARLY),
        (32, 6, SECOND, None, 4, EARLY),
    ]
    attendance = [
        (4, "Safety", date(2011, 11, 1), date(2011, 11, 3), "failed"),
        (4, "SAFETY ", date(2011, 11, 28), FIRST, "Passed "),
        (4, "Safety", date(2012, 3, 1), date(2012, 3, 2), "passed"),
        (5, "Safety", date(2012, 11, 29), SECOND, "passed"),
        (5, "Safety", date(2012, 11, 29), SECOND, "passed"),
        (5, None, date(2012, 5, 2), date(2012, 5, 1), "passed"),
        (6, "Safety", date(2011, 12, 30), date(2012, 1, 2), "passed"),
        (7, "Safety", date(2011, 2, 1), None, "passed"),
    ]
    hr_tables = {
        "performance_review": reviews,
        "training_attendance": [(*row, EARLY) for row in attendance],
    }
    return write_extracts(
        tmp_path_factory.mktemp("reviews"), build_small_company() | hr_tables
    )


def test_review_analysis_applies_corrections_and_counts_valid_reviews_in_each_breakdown(
    spark, source
):
    assert_rows(
        run_performance_review_analysis(spark, source),
        [
            ("department", 3, "Sales", 4, 2, 3.25, 1, 1),
            ("department", 12, "Quality", 2, 1, 2.5, 1, 1),
            ("manager", 1, "Ada Stone", 2, 1, 4.0, 0, 1),
            ("manager", 4, "Dee Park", 2, 1, 2.5, 1, 0),
            ("manager", None, None, 2, 1, 2.5, 1, 1),
            ("training", 0, "untrained", 4, 3, 2.25, 2, 0),
            ("training", 1, "trained", 2, 2, 4.5, 0, 2),
        ],
    )


def test_training_effect_treats_pass_on_later_review_date_as_control_and_drops_pairs_without_control(
    spark, source
):
    assert_rows(run_training_effect(spark, source), [("safety", 1, 3.0, 5.0, 2.0, 2.5)])


def test_course_completion_groups_learners_by_first_attempt_year(spark, source):
    expected = [
        ("safety", 2011, 3, 5, 1, 2, 16.5),
        ("safety", 2012, 1, 1, 1, 1, 2.0),
        (None, 2012, 1, 1, 0, 0, None),
    ]
    assert_rows(run_course_completion(spark, source), expected)


def test_scorecard_includes_every_year_of_employment(spark, source):
    assert_rows(
        run_employee_scorecard(spark, source).where("employee_id = 4"),
        [
            (4, 2011, 3, "M", "M", None, 1, 1, 3, 1, None, None),
            (4, 2012, 3, "M", "M", None, 2, 1, 5, 1, 1000, Decimal("30.008")),
            (4, 2013, 3, "M", "M", None, 3, 0, None, 0, None, None),
            (4, 2014, 3, "M", "M", None, 4, 0, None, 0, None, None),
        ],
    )
