"""Signed amounts and settlement status for typed cash book entries and statement lines."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, greatest, when

from daybook.functions.missing import ColumnOrName, as_column, is_in
from daybook.policy import SETTLED_OUTSIDE_BANK


def signed_delta(amount: ColumnOrName, entry_type: ColumnOrName) -> Column:
    """Return ``amount`` for income, ``-amount`` for expenditure and zero for any other type.

    The result is null if the amount or the type is null.
    """
    amount = as_column(amount)
    entry_type = as_column(entry_type)
    return (
        when(entry_type == "income", amount)
        .when(entry_type == "expenditure", -amount)
        .when(entry_type.isNotNull() & amount.isNotNull(), 0)
    )


def binary_delta(amount: ColumnOrName, entry_type: ColumnOrName) -> Column:
    """Return the signed amount for two-date accounts, where all non-income types are outflows."""
    amount = as_column(amount)
    entry_type = as_column(entry_type)
    return when(entry_type == "income", amount).when(entry_type.isNotNull(), -amount)


def paid_flag(
    bank_id: ColumnOrName,
    pay_method: ColumnOrName,
    methods: Iterable[str] = SETTLED_OUTSIDE_BANK,
) -> Column:
    """Return whether the entry was settled, through the bank or outside it. Never null."""
    return as_column(bank_id).isNotNull() | is_in(pay_method, methods)


def bank_gain(credit: ColumnOrName, debit: ColumnOrName) -> Column:
    """Return the credit if it is non-null (including zero), otherwise the negated debit."""
    return coalesce(credit, -as_column(debit))


def bank_delta(credit: ColumnOrName, debit: ColumnOrName) -> Column:
    """Return the greater of the credit and the negated debit, as used by two-date accounts."""
    return greatest(credit, -as_column(debit))
