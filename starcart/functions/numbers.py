"""Numeric parsing of dirty strings, and ratios rounded without floating-point error."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from starcart.schemas import MONEY, MONEY_TOTAL

# Validating the format first rejects values that a cast would accept ("NaN", "1d") and avoids the
# cost of an exception inside the cast for each unparseable value.
_NUMBER_PATTERN = r"^\s*[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\s*\z"
_INTEGER_PATTERN = r"^\s*[+-]?\d++\s*\z"

_EXACT_DECIMAL_TYPE = "decimal(32,2)"


def to_long(text: Column) -> Column:
    """Parse a string as a 64-bit integer; return null if invalid."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def to_double(text: Column) -> Column:
    """Parse a string as a double; return null if invalid."""
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def to_decimal(text: Column, dtype: DecimalType) -> Column:
    """Parse a string as the given decimal type, rounding half away from zero; return null if invalid.

    The magnitude is checked first, because a cast takes minutes to expand an extreme exponent.
    """
    magnitude = F.abs(to_double(text))
    parsed = F.when(
        magnitude < 10.0 ** (-dtype.scale - 1), F.lit(0).cast(dtype)
    ).otherwise(text.try_cast(dtype))
    return F.when(magnitude < 1e39, parsed)


def to_amount(text: Column) -> Column:
    """Parse a monetary amount, rounding half away from zero to two decimal places; return null if invalid."""
    return to_decimal(text, MONEY)


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two counts or amounts, returning a decimal rounded half away from zero to two places.

    Returns null if the denominator is zero. The remainder is subtracted before dividing to avoid double
    rounding: an inexact decimal quotient is itself rounded, which could make a value just below a half round up.
    """
    num = numerator.cast(_EXACT_DECIMAL_TYPE)
    denom = denominator.cast(_EXACT_DECIMAL_TYPE)
    dividend = F.abs(num) * 200 + F.abs(denom)
    divisor = F.abs(denom) * 2
    hundredths = ((dividend - dividend % divisor) / divisor).cast("decimal(28,0)")
    signed_scale = F.when((num < 0) == (denom < 0), Decimal("0.01")).otherwise(
        Decimal("-0.01")
    )
    return F.when(denom != 0, hundredths * signed_scale).cast(MONEY_TOTAL)


def percent(part: Column, total: Column) -> Column:
    """Return `100 * part / total` rounded half away from zero to two decimal places, or null if `total` is zero."""
    return rounded_ratio(part * 100, total).cast("double")
