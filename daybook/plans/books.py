"""Typed cash book and bank statement inputs for most entry points, and reconciliation checks."""

from pyspark.sql import DataFrame, SparkSession

from daybook.accounts import reconciliation, statement
from daybook.accounts.balances import bank_balance_asof
from daybook.accounts.ledger import (
    last_bank_date,
    prepare_bank,
    prepare_entries,
    prepare_ledger,
)
from daybook.operators.calendars import month_calendar
from daybook.operators.skew import count_rows_by_key, ensure_parallelism
from daybook.period import Period
from daybook.policy import YEARS_ON_RECORD
from daybook.sources.tables import read_table, read_tables

BOOKS = ("cash_book", "bank_statement")


def read_books(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the raw cash book and bank statement tables."""
    return read_tables(spark, data_dir, BOOKS)


def typed_cash_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cash book with typed columns, signed amounts and a paid flag."""
    return prepare_entries(read_table(spark, data_dir, "cash_book"))


def typed_bank_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bank statement with typed columns and one signed amount per line."""
    return prepare_bank(read_table(spark, data_dir, "bank_statement"))


def read_ledger_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the raw cash book and typed bank statement used to build a ledger."""
    cash_book, statement_lines = read_books(spark, data_dir)
    return ensure_parallelism(cash_book, "entry_id"), prepare_bank(statement_lines)


def annual_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every entry with its signed amount, paid flag and three ledger dates."""
    return prepare_ledger(*read_ledger_inputs(spark, data_dir))


def last_bank_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the completion date of each bank transaction."""
    return last_bank_date(typed_bank_statement(spark, data_dir))


def bank_id_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cash book total and statement total for each bank transaction."""
    bank = typed_bank_statement(spark, data_dir)
    return reconciliation.join_totals(typed_cash_book(spark, data_dir), bank)


def bank_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bank transactions whose cash book and statement totals differ."""
    bank = typed_bank_statement(spark, data_dir)
    return reconciliation.reconcile(typed_cash_book(spark, data_dir), bank)


def bank_id_set_check(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return bank ids found in only one of the two tables. In strict mode, raise if any exist."""
    counts = count_rows_by_key(*read_books(spark, data_dir), ["bank_id"])
    return reconciliation.unshared_bank_ids(counts, strict)


def repeated_bank_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with a repeated bank id: batch-paid entries and instalment statement lines."""
    return reconciliation.rows_sharing_bank_ids(*read_books(spark, data_dir))


def monthly_bank_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's bank movement and how much of it the cash book accounts for."""
    cash_book, bank = read_ledger_inputs(spark, data_dir)
    return reconciliation.bank_bridge(cash_book, prepare_ledger(cash_book, bank), bank)


def monthly_bank_balances(
    spark: SparkSession, data_dir: str, period: Period = YEARS_ON_RECORD
) -> DataFrame:
    """Return the latest statement balance before the start of each month, with its date."""
    bank = typed_bank_statement(spark, data_dir)
    return bank_balance_asof(bank, month_calendar(spark, period))


def statement_continuity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statement lines whose running balance is inconsistent with the previous line."""
    return statement.find_balance_breaks(typed_bank_statement(spark, data_dir))


def overdraft_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods during which the account was overdrawn."""
    return statement.find_overdrafts(typed_bank_statement(spark, data_dir))
