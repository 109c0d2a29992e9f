"""The annual ledger: every entry with its signed amount and its three dates.

An entry is recognised on its ``accounting_date``, processed on its ``processed_date``, and paid
on its ``payment_date``. Debtors, prepayments and money in transit are all entries whose dates
fall on different sides of a cutoff date.
"""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, struct, when

from daybook.functions.dates import classify_by_period
from daybook.functions.entries import bank_gain, paid_flag, signed_delta
from daybook.functions.missing import strict_max
from daybook.operators.cleaning import clean_dates, clean_money, add_pushdown_barrier
from daybook.operators.joins import salted_join
from daybook.operators.selection import (
    filter_values,
    filter_to_period,
    filter_valid_keys,
)
from daybook.period import Period
from daybook.policy import INTERNAL_CATEGORIES, SETTLED_OUTSIDE_BANK
from daybook.sources.schemas import DATE_CELLS, MONEY_CELLS

ENTRY_DETAILS = ("bank_id", "description", "counterparty", "category", "pay_method")
LEDGER_DATES = ("accounting_date", "processed_date", "payment_date")
LEDGER_COLUMNS = ("entry_id", *ENTRY_DETAILS, "delta", "paid", *LEDGER_DATES)
BANK_COLUMNS = (
    "bank_order",
    "bank_id",
    "txn_date",
    "txn_description",
    "balance",
    "account_gain",
)


def prepare_entries(
    cash_book: DataFrame, settled_methods: Iterable[str] = SETTLED_OUTSIDE_BANK
) -> DataFrame:
    """Parse the cash book and derive the columns that do not depend on the bank statement.

    Adds ``delta``, ``paid`` and two coalesced dates: ``arose`` comes from the entry's earliest
    lifecycle stage with a non-null date, and ``handled`` from the latest.
    """
    typed = clean_dates(
        clean_money(cash_book, MONEY_CELLS["cash_book"]), DATE_CELLS["cash_book"]
    )
    return typed.withColumns(
        {
            "delta": signed_delta("amount", "entry_type"),
            "paid": paid_flag("bank_id", "pay_method", settled_methods),
            "arose": coalesce("incurred", "invoiced", "processed"),
            "handled": coalesce("processed", "invoiced", "incurred"),
        }
    )


def prepare_bank(statement: DataFrame) -> DataFrame:
    """Parse the bank statement and add each line's signed amount as ``account_gain``."""
    typed = clean_money(statement, MONEY_CELLS["bank_statement"])
    typed = clean_dates(typed, DATE_CELLS["bank_statement"])
    return typed.withColumn("account_gain", bank_gain("credit", "debit")).select(
        *BANK_COLUMNS
    )


def last_bank_date(bank: DataFrame) -> DataFrame:
    """Return the latest date per bank id as ``bank_date``, or null if any line has a null date."""
    lines = filter_valid_keys(bank, "bank_id")
    return lines.groupBy("bank_id").agg(strict_max("txn_date").alias("bank_date"))


def attach_bank_date(
    entries: DataFrame, bank: DataFrame, keys_like: DataFrame | None = None
) -> DataFrame:
    """Add ``bank_date`` to every entry without duplicating entries paid in instalments."""
    bank_dates = last_bank_date(bank)
    return salted_join(
        entries, bank_dates, ["bank_id"], left_id="entry_id", left_keys_like=keys_like
    )


def ledger_dates(bank_date: Column) -> dict[str, Column]:
    """Return expressions for the three ledger dates. Unpaid entries get a null payment date."""
    payment_date = when(col("paid"), coalesce(bank_date, "handled"))
    return {
        "accounting_date": coalesce("arose", bank_date),
        "processed_date": coalesce("processed", payment_date),
        "payment_date": payment_date,
    }


def resolve_dates(entries: DataFrame) -> DataFrame:
    """Add the three ledger dates to entries that already have a ``bank_date`` column."""
    return entries.withColumns(ledger_dates(col("bank_date")))


def prepare_ledger(
    cash_book: DataFrame, bank: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Build the annual ledger, one row per entry. ``keep`` lists extra parsed columns to retain."""
    return _build_ledger(prepare_entries(cash_book), cash_book, bank, keep)


def period_ledger(cash_book: DataFrame, bank: DataFrame, period: Period) -> DataFrame:
    """Build the ledger for an accounting period, dropping most other entries before the join."""
    entries = add_pushdown_barrier(prepare_entries(cash_book), "arose")
    candidates = entries.filter(
        isnull("arose") | (classify_by_period("arose", period) == "during")
    )
    ledger = _build_ledger(candidates, cash_book, bank)
    return filter_to_period(ledger, "accounting_date", period.start, period.end)


def unsettled_ledger(cash_book: DataFrame, bank: DataFrame, as_of: date) -> DataFrame:
    """Build the ledger, excluding entries the cash book alone shows as settled before ``as_of``."""
    entries = add_pushdown_barrier(prepare_entries(cash_book), "processed")
    is_settled = (col("paid") & (col("processed") < as_of)).eqNullSafe(True)
    return _build_ledger(entries.filter(~is_settled), cash_book, bank)


def aggregate_ledger(
    cash_book: DataFrame, bank: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Pre-aggregate the ledger's ``delta`` and count of ``entries`` by category, day and sign.

    This is sufficient for totals by accounting date and avoids shuffling the full cash book:
    entries are aggregated before the join, and only undated ones keep their bank id as a join key.
    """
    join_key = when(isnull("arose"), col("bank_id")).alias("bank_id")
    totals = (
        prepare_entries(cash_book)
        .groupBy(
            "category", "arose", join_key, col("delta") > 0, col("delta") < 0, *keep
        )
        .agg(F.sum("delta").alias("delta"), count("*").alias("entries"))
    )
    dated = salted_join(
        totals,
        last_bank_date(bank),
        ["bank_id"],
        left_id=struct("category", "arose"),
        left_keys_like=cash_book,
    )
    accounting_date = ledger_dates(col("bank_date"))["accounting_date"].alias(
        "accounting_date"
    )
    return dated.select("category", accounting_date, "delta", "entries", *keep)


def exclude_internal(
    ledger: DataFrame, categories: Iterable[str] = INTERNAL_CATEGORIES
) -> DataFrame:
    """Filter out the society's internal transfers, keeping entries with a null category."""
    return filter_values(ledger, "category", categories, exclude=True)


def _build_ledger(
    entries: DataFrame, cash_book: DataFrame, bank: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    dated = resolve_dates(attach_bank_date(entries, bank, keys_like=cash_book))
    return dated.select(*LEDGER_COLUMNS, *keep)
