"""Impact analysis for changes to the regex patterns used to parse free text.

Each result is computed with the old and new patterns in one pass, which avoids joining results.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, equal_null, lit

from daybook.accounts.two_date import (
    assign_next_bill,
    bill_dates,
    charged_to_bills,
    term_bills,
)
from daybook.billing.tickets import deductible_flag, join_events, ticket_type
from daybook.functions.text import barcode_flag
from daybook.operators.cleaning import add_pushdown_barrier
from daybook.policy import Patterns


def deductible_changes(
    purchases: DataFrame, ticket_events: DataFrame, old: Patterns, new: Patterns
) -> DataFrame:
    """Return the tickets whose deductible flag would change."""
    versions = {"old": old, "new": new}
    barcode_flags = {
        f"{version}_barcode": barcode_flag("message", p)
        for version, p in versions.items()
    }
    dinner_flags = {
        f"{version}_dinner": col("event_name").rlike(p.dinner)
        for version, p in versions.items()
    }
    tickets = join_events(
        purchases.withColumns(barcode_flags),
        ticket_events.withColumns(dinner_flags),
        purchases,
    )
    flags = [
        deductible_flag(f"{version}_dinner", f"{version}_barcode")
        for version in versions
    ]
    return _changed_rows(tickets, "deductible", "purchase_id", *flags)


def ticket_type_changes(deposits: DataFrame, old: Patterns, new: Patterns) -> DataFrame:
    """Return the deposits whose ticket type would change."""
    return _changed_rows(
        deposits, "ticket_type", "deposit_id", ticket_type(old), ticket_type(new)
    )


def transfer_changes(
    entries: DataFrame, lines: DataFrame, old: Patterns, new: Patterns
) -> DataFrame:
    """Return the entries whose term bill would change. Other transfer dates are unaffected."""
    old_dates, new_dates = (
        bill_dates(term_bills(entries, p.term_bill), lines) for p in (old, new)
    )
    charged = charged_to_bills(entries, old_dates).withColumnRenamed(
        "bill_date", "old_date"
    )
    reassigned = assign_next_bill(charged, new_dates)
    return _changed_rows(
        reassigned, "transferred", "entry_id", col("old_date"), col("bill_date")
    )


def _changed_rows(
    df: DataFrame, result_name: str, id_col: str, old: Column, new: Column
) -> DataFrame:
    value_cols = ("old_value", "new_value")
    compared = df.select(
        lit(result_name), id_col, old.cast("string"), new.cast("string")
    )
    compared = add_pushdown_barrier(
        compared.toDF("result", "row_id", *value_cols), *value_cols
    )
    return compared.filter(~equal_null(*value_cols))
