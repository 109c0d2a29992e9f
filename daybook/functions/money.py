"""Parsing and aggregation of monetary amounts. Amounts are always decimal, so totals are exact."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, regexp_replace, replace, trim, when
from pyspark.sql.types import DecimalType

from daybook.functions.missing import ColumnOrName, as_column, or_zero

MONEY = "decimal(18,2)"
TOTAL = "decimal(28,2)"
FINE_TOTAL = "decimal(28,4)"

_WHOLE_DIGITS = 16
_PLAIN_NUMBER = r"^[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)\z"


def signed_money(text: ColumnOrName, places: int = 2) -> Column:
    """Parse a signed amount such as ``-£1,200.50``, returning null for invalid input.

    Pound signs, commas and surrounding spaces are ignored. Extra decimal places are rounded
    half away from zero.
    """
    return _as_decimal(trim(replace(replace(text, lit("£")), lit(","))), places)


def digits_money(text: ColumnOrName, places: int = 2) -> Column:
    """Parse only digits and decimal points, so ``(£15.00)`` and ``-£15`` both return 15."""
    return _as_decimal(regexp_replace(text, "[^0-9.]+", ""), places)


def _as_decimal(number: Column, places: int) -> Column:
    # Validate first: the cast alone would also accept exponents, tabs and non-ASCII digits.
    decimal_type = DecimalType(_WHOLE_DIGITS + places, places)
    return when(number.rlike(_PLAIN_NUMBER), number.try_cast(decimal_type))


def total(amount: ColumnOrName) -> Column:
    """Sum the non-null amounts in a group, returning zero if there are none."""
    return or_zero(F.sum(amount)).cast(TOTAL)


def total_where(condition: Column, amount: ColumnOrName) -> Column:
    """Sum the amounts in a group for rows that match the condition."""
    return total(when(condition, as_column(amount)))


def total_in(amount: ColumnOrName) -> Column:
    """Sum the positive amounts in a group."""
    return total_where(as_column(amount) > 0, amount)


def total_out(amount: ColumnOrName) -> Column:
    """Sum the absolute values of the negative amounts in a group."""
    return total_where(as_column(amount) < 0, -as_column(amount))


def side_of(
    amount: ColumnOrName,
    positive_label: str = "income",
    negative_label: str = "expenditure",
) -> Column:
    """Label an amount by its sign, returning null for zero or null amounts."""
    amount = as_column(amount)
    return when(amount > 0, positive_label).when(amount < 0, negative_label)


def to_pennies(amount: ColumnOrName) -> Column:
    """Convert a decimal amount to integer pennies."""
    return (as_column(amount) * 100).cast("bigint")


def from_pennies(pennies: ColumnOrName) -> Column:
    """Convert integer pennies to a decimal amount."""
    return (as_column(pennies).cast("decimal(20,0)") / 100).cast(MONEY)
