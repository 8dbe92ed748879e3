from decimal import Decimal

import pytest
from pyspark.sql.types import DecimalType, LongType, VarcharType

from tallyhouse.operators.constraints import (
    find_primary_key_violations,
    conform_to_schema,
    find_foreign_key_violations,
    find_overlong_values,
    validate_constraints,
)
from tallyhouse.storage.spec import ForeignKey, TableSpec
from tests.comparison import assert_rows

SHELF = TableSpec(
    "shelf", {"aisle": LongType(), "level": LongType()}, key=("aisle", "level")
)
SHELF_FOREIGN_KEY = ForeignKey(("in_aisle", "on_level"), SHELF)
BOX = TableSpec(
    "box",
    {"code": VarcharType(2), "in_aisle": LongType(), "on_level": LongType()},
    key=("code",),
    foreign_keys=(SHELF_FOREIGN_KEY,),
)
PRICE = TableSpec("price", {"id": LongType(), "amount": DecimalType(4, 2)})


@pytest.fixture
def boxes(spark):
    rows = [
        ("a   ", 1, 1, 1),
        ("b", 1, 1, 1),
        ("B ", 1, 1, 1),
        ("c", 1, 1, 3),
        (None, 1, 1, 1),
        ("d", 1, 2, 1),
        ("e", 9, None, 1),
        ("f", 1, 1, 1),
        ("ggg", 1, 2, 2),
    ]
    return spark.createDataFrame(
        rows, "code string, in_aisle long, on_level long, copies long"
    )


@pytest.fixture
def shelves(spark):
    return spark.createDataFrame([(1, 1), (2, 2)], SHELF.schema)


def test_validate_constraints_reports_all_violations_per_row(spark, boxes, shelves):
    existing_df = spark.createDataFrame([("F", 1, 1)], BOX.schema)
    assert_rows(
        validate_constraints(
            boxes, BOX, {SHELF_FOREIGN_KEY: shelves}, existing_df
        ).select("code", "reasons"),
        [
            ("a   ", None),
            ("b", ["repeated_key"]),
            ("B ", ["repeated_key"]),
            ("c", ["repeated_key"]),
            (None, ["null_key"]),
            ("d", ["no_parent:shelf"]),
            ("e", None),
            ("f", ["key_already_stored"]),
            ("ggg", ["repeated_key", "no_parent:shelf", "too_long:code"]),
        ],
    )


def test_violation_counts_include_collapsed_duplicates(boxes):
    assert_rows(find_overlong_values(boxes, BOX), [("code", "ggg", 3, 2, 2)])
    expected_violations = [
        ("b", 2, False),
        ("c", 3, False),
        ("ggg", 2, False),
        (None, 1, True),
    ]
    assert_rows(find_primary_key_violations(boxes, BOX.key), expected_violations)


def test_partially_null_foreign_key_is_not_a_violation(boxes, shelves):
    assert_rows(
        find_foreign_key_violations(
            boxes, SHELF_FOREIGN_KEY.columns, shelves, SHELF.key
        ),
        [(1, 2, 2)],
    )


def test_conform_to_schema_rounds_half_away_from_zero_and_fills_missing_columns(spark):
    amounts_df = spark.createDataFrame(
        [(Decimal("0.015"),), (Decimal("-0.025"),), (None,)], "amount decimal(19,4)"
    )
    assert_rows(
        conform_to_schema(amounts_df, PRICE),
        [(None, Decimal("0.02"), 1), (None, Decimal("-0.03"), 1), (None, None, 1)],
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_conform_to_schema_raises_on_decimal_overflow(spark, settings, ansi):
    with settings({"spark.sql.ansi.enabled": ansi}), pytest.raises(
        Exception, match="price.amount .* 99.9950"
    ):
        conform_to_schema(
            spark.createDataFrame([(Decimal("99.995"),)], "amount decimal(19,4)"), PRICE
        ).collect()
