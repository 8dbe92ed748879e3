from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql.functions import col

from tallyhouse.functions import dates, money, text
from tallyhouse.plans.dimensions import dim_date
from tests.comparison import assert_rows


def test_title_matching_ignores_only_case_and_trailing_spaces(spark):
    cases = [
        ("BUYER  ", True, False),
        (" Buyer", False, False),
        ("Buyer\t", False, False),
        ("Senior Buyer", False, False),
        ("Co-MANAGER of buyers", False, True),
        (None, None, None),
    ]
    titles_df = spark.createDataFrame([case[:1] for case in cases], "title string")
    assert_rows(
        titles_df.select("title", text.is_buyer("title"), text.is_manager("title")),
        cases,
    )


def test_trimmed_length_counts_code_points_without_trailing_spaces(spark):
    cases = [("😀😀", 2), ("é", 2), (" a  ", 2), ("a\t", 2), ("", 0), (None, None)]
    values_df = spark.createDataFrame([case[:1] for case in cases], "value string")
    assert_rows(values_df.select("value", text.trimmed_length("value")), cases)


def test_null_is_empty_in_full_name_but_propagates_in_label(spark):
    input_df = spark.createDataFrame(
        [("Ivy", None, 123456), (None, None, None)],
        "first string, last string, id long",
    )
    result_df = input_df.select(
        text.full_name("first", "last"),
        text.numbered_label("Room", "id"),
        text.format_composite_key("id", "last"),
    )
    assert_rows(
        result_df, [("Ivy ", "Room 123456", "123456|NULL"), (" ", None, "NULL|NULL")]
    )


def test_dim_date_matches_day_by_day_reference(spark):
    date_range = dates.DateRange.years(1999, 2028)
    expected, week = [], 0
    for day in (
        date_range.first + timedelta(offset) for offset in range(date_range.days)
    ):
        weekday = day.isoweekday() % 7 + 1
        week = 1 if (day.month, day.day) == (1, 1) else week + (weekday == 1)
        expected.append(
            (
                day,
                day.year,
                day.month,
                (day.month + 2) // 3,
                weekday,
                week,
                day.strftime("%A"),
            )
        )
    assert max(row[5] for row in expected) == 54
    assert_rows(dim_date(spark, date_range), expected)


def test_dim_date_is_empty_when_end_precedes_start(spark):
    assert dim_date(
        spark, dates.DateRange(date(2012, 1, 2), date(2011, 1, 1))
    ).isEmpty()


def test_completed_years_increments_on_anniversary(spark):
    cases = [
        (date(2000, 6, 15), 14),
        (date(2000, 6, 16), 13),
        (date(2014, 6, 15), 0),
        (date(2014, 6, 16), None),
    ]
    dates_df = spark.createDataFrame([case[:1] for case in cases], "day date")
    assert_rows(
        dates_df.select("day", dates.completed_years("day", date(2014, 6, 15))), cases
    )


def test_apply_rate_avoids_double_rounding(spark):
    cases = [
        ("49.9999", "0.0001", "0.00"),
        ("50", "0.0001", "0.01"),
        ("-50", "0.0001", "-0.01"),
        ("999999999999999.9999", "1000000.0001", "1000000000099999999900.00"),
    ]
    rows = [tuple(map(Decimal, case)) for case in cases]
    amounts_df = spark.createDataFrame(
        [row[:2] for row in rows], "amount decimal(38,4), rate decimal(19,4)"
    )
    assert_rows(
        amounts_df.select("*", money.apply_rate(col("amount"), col("rate"))), rows
    )
