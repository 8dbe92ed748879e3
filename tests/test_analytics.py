"""Tests for the business rules of selected analytics jobs, using small hand-computed examples."""

from datetime import date, datetime
from decimal import Decimal
from unittest.mock import Mock

from tallyhouse.analytics import quotas, revenue, teams, workforce
from tallyhouse.functions.dates import DateRange
from tallyhouse.sources.extracts import Extracts
from tests.comparison import assert_rows
from tests.samples import build_small_company, write_extracts

RECORDED_AT = datetime(2015, 1, 1)


def day(month, day_of_month):
    return date(2013, month, day_of_month)


def order(order_id, seller_id, amount, order_date):
    return (
        order_id,
        101,
        seller_id,
        False,
        Decimal(amount),
        order_date,
        None,
        None,
        None,
        RECORDED_AT,
    )


def write_company_with_overrides(output_dir, **overrides):
    return write_extracts(output_dir, build_small_company() | overrides)


def test_team_sales_counts_each_seller_once_for_returning_manager(spark, tmp_path):
    # Managers 4 and 7 lead sellers 5 and 6, but manager 4 is assigned to another department in February.
    assignments = [
        (employee_id, 3, day(1, 1), None, RECORDED_AT) for employee_id in (4, 5, 6, 7)
    ]
    assignments.append((4, 1, day(2, 1), day(2, 28), RECORDED_AT))
    sales = [
        (5, 1, (1, 31)),
        (6, 20, (2, 1)),
        (5, 300, (3, 1)),
        (4, 4000, (3, 31)),
        (6, 50000, (4, 1)),
    ]
    orders = [
        order(order_id, seller_id, amount, datetime(2013, *month_day, 23))
        for order_id, (seller_id, amount, month_day) in enumerate(sales)
    ]
    source_dir = write_company_with_overrides(
        tmp_path, employee_department_history=assignments, sales_order_header=orders
    )
    assert_rows(
        teams.run_manager_team_sales(spark, source_dir),
        [
            (4, 3, day(1, 1), 4000, 301, 1),
            (7, 3, day(1, 1), 0, 4321, 3),
            (4, 3, day(4, 1), 0, 50000, 1),
            (7, 3, day(4, 1), 0, 50000, 1),
        ],
    )


def test_team_sales_avoids_join_explosion_with_many_returning_managers(
    spark, monkeypatch
):
    managers_df = spark.range(4000).selectExpr(
        "id AS manager_id", "1L AS department_id"
    )
    periods_expr = "stack(2, DATE'2013-01-01', DATE'2013-01-31', DATE'2013-03-20', DATE'2013-03-31') AS (valid_from, valid_to)"
    versions_df = spark.range(8000).selectExpr(
        "id AS employee_id", "1L AS department_id", periods_expr
    )
    order_dates_expr = "explode(array(TIMESTAMP_NTZ'2013-01-05', TIMESTAMP_NTZ'2013-03-25')) AS order_date"
    orders_df = spark.range(4000, 8000).selectExpr(
        "id AS sales_person_id", "1.0000 AS total_due", order_dates_expr
    )
    join_spy = Mock(wraps=teams.fan_out_join)
    monkeypatch.setattr(teams, "fan_out_join", join_spy)

    team_sales_df = teams.manager_team_sales(managers_df, versions_df, orders_df)
    assert_rows(
        team_sales_df.groupBy("team_sales", "team_sellers").count(),
        [(8000, 4000, 4000)],
    )
    assert [df.count() for df in join_spy.call_args.args[:2]] == [1, 1]


def test_headcount_includes_earlier_joiners_and_drops_leavers_day_after_end_date(
    spark, tmp_path
):
    assignments = [
        (1, 1, day(1, 15), day(3, 31), RECORDED_AT),
        (2, 1, day(3, 31), None, RECORDED_AT),
    ]
    extracts = Extracts(
        spark,
        write_company_with_overrides(tmp_path, employee_department_history=assignments),
    )
    date_range = DateRange(day(2, 1), day(4, 30))
    headcount_df = workforce.monthly_headcount(
        extracts, workforce.department_versions(extracts), date_range
    )
    expected = [
        (1, day(2, 1), 1, 0, 0),
        (1, day(3, 1), 2, 1, 0),
        (1, day(4, 1), 1, 0, 1),
    ]
    assert_rows(headcount_df.where("department_id = 1"), expected)


def test_quota_uses_latest_revision_and_ends_at_next_quota_or_after_three_months(
    spark, tmp_path
):
    quotas_by_date = {
        datetime(2013, 10, 1): 50,
        datetime(2013, 10, 1, 9): 200,
        datetime(2013, 11, 30): 100,
    }
    sales_by_date = {
        datetime(2013, 11, 29, 23): 100,
        datetime(2014, 2, 27): 25,
        datetime(2014, 2, 28): 999,
    }
    source_dir = write_company_with_overrides(
        tmp_path,
        sales_person_quota_history=[
            (4, quota_date, Decimal(quota), RECORDED_AT)
            for quota_date, quota in quotas_by_date.items()
        ],
        sales_order_header=[
            order(amount, 4, amount, order_date)
            for order_date, amount in sales_by_date.items()
        ],
    )
    attainment_df = quotas.run_quota_attainment(spark, source_dir)
    end_date = date(2014, 2, 28)
    assert_rows(
        attainment_df,
        [
            (4, day(10, 1), day(11, 30), 200, 1, 100, 0.5),
            (4, day(11, 30), end_date, 100, 1, 25, 0.25),
        ],
    )
    assert_rows(quotas.miss_streaks(attainment_df), [(4, day(10, 1), end_date, 2, 175)])


def test_allocated_amounts_sum_to_order_total(spark, tmp_path):
    order_lines = [
        (1, 10, 1, Decimal(3)),
        (1, 11, 2, Decimal(3)),
        (2, 10, 1, None),
        (2, 11, 1, None),
        (2, 12, 1, None),
    ]
    source_dir = write_company_with_overrides(
        tmp_path,
        sales_order_header=[
            order(1, 4, "100", RECORDED_AT),
            order(2, 4, "-0.995", RECORDED_AT),
        ],
        sales_order_detail=[(*line, RECORDED_AT) for line in order_lines],
    )
    allocations = ["33.33", "66.67", "-0.34", "-0.33", "-0.33"]
    expected = [
        (*line[:2], Decimal(amount)) for line, amount in zip(order_lines, allocations)
    ]
    assert_rows(revenue.run_allocate_order_totals(spark, source_dir), expected)
