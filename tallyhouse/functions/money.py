"""Exact decimal arithmetic for monetary amounts. Casting to a smaller scale rounds half away from zero."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when
from pyspark.sql.types import DecimalType

MONEY = DecimalType(19, 4)
MONEY_TOTAL = DecimalType(38, 4)
CENTS = DecimalType(18, 2)
CENTS_TOTAL = DecimalType(38, 2)


def total(amount: Column | str, result_type: DecimalType = MONEY_TOTAL) -> Column:
    """Return the exact sum of a group's amounts, or 0 if it has no non-null values."""
    return coalesce_zero(F.sum(amount), result_type)


def coalesce_zero(
    amount: Column | str, result_type: DecimalType = MONEY_TOTAL
) -> Column:
    return coalesce(amount, lit(0)).cast(result_type)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the quotient as a double, or null if the denominator is not positive."""
    return when(denominator > 0, numerator.cast("double") / denominator.cast("double"))


def apply_rate(amount: Column, rate: Column) -> Column:
    """Multiply an amount by a rate with up to four decimal places, rounding once to cents.

    Spark reduces the scale of a high-precision decimal product to six, which would cause double
    rounding. Multiplying by the rate in basis points doesn't increase the scale, so no digits are lost.
    """
    basis_points = (rate * 10_000).cast(DecimalType(20, 0))
    scaled_amount = F.round(amount * basis_points, -2)
    return (scaled_amount * lit(Decimal("0.0001"))).cast(CENTS_TOTAL)
