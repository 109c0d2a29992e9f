"""Audit preparation: anomaly detection, sampling and matching of unlinked statement lines."""

from pyspark.sql import DataFrame, SparkSession

from daybook.accounts import audit, batches, matching, pattern_changes, two_date
from daybook.accounts.allocation import allocate_payments
from daybook.accounts.ledger import period_ledger
from daybook.incremental.edits import cell_changes
from daybook.operators.totals import union_tables
from daybook.period import Period
from daybook.plans.books import (
    annual_ledger,
    read_ledger_inputs,
    read_books,
    typed_bank_statement,
    typed_cash_book,
)
from daybook.policy import ANNUAL_YEAR, PROPOSED_PATTERNS, Patterns
from daybook.sources.tables import read_table, read_tables


def duplicate_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find probable duplicate entries in the cash book."""
    return audit.find_probable_duplicates(*read_ledger_inputs(spark, data_dir))


def refund_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to the entry it most likely reverses."""
    return audit.match_refunds(*read_ledger_inputs(spark, data_dir))


def recurring_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments that recur monthly with the same amount and counterparty."""
    return audit.find_recurring_payments(annual_ledger(spark, data_dir))


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entries whose amount is unusually large for their category."""
    return audit.find_outliers(typed_cash_book(spark, data_dir))


def audit_sample(
    spark: SparkSession, data_dir: str, period: Period = ANNUAL_YEAR
) -> DataFrame:
    """Draw a monetary unit sample of the year's entries, weighted by amount."""
    ledger = period_ledger(*read_ledger_inputs(spark, data_dir), period)
    return audit.monetary_unit_sample(ledger, period)


def bank_match_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the best-matching unpaid entry for each statement line without a bank id."""
    bank = typed_bank_statement(spark, data_dir)
    return matching.suggest_matches(typed_cash_book(spark, data_dir), bank)


def one_to_one_bank_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match unlinked statement lines to unpaid entries, using each at most once."""
    bank = typed_bank_statement(spark, data_dir)
    return matching.match_one_to_one(typed_cash_book(spark, data_dir), bank)


def batch_payment_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of unpaid entries that sum to an unlinked line, such as a paying-in slip."""
    bank = typed_bank_statement(spark, data_dir)
    return batches.match_batches(typed_cash_book(spark, data_dir), bank)


def instalment_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate batch and instalment payments to their entries, oldest first (FIFO)."""
    return allocate_payments(*read_ledger_inputs(spark, data_dir))


def cash_book_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every cell-level change made by cash book edits, with the old and new text."""
    return cell_changes(*read_tables(spark, data_dir, ["cash_book", "cash_book_edits"]))


def pattern_change_impact(
    spark: SparkSession,
    data_dir: str,
    new: Patterns = PROPOSED_PATTERNS,
    old: Patterns = Patterns(),
) -> DataFrame:
    """Return every ticket, deposit and entry whose result would change under the new patterns."""
    ticket_tables = read_tables(spark, data_dir, ["purchases", "ticket_events"])
    cash_book, statement = read_books(spark, data_dir)
    books = two_date.unsigned_entries(cash_book), two_date.unsigned_lines(statement)
    return union_tables(
        [
            pattern_changes.deductible_changes(*ticket_tables, old, new),
            pattern_changes.ticket_type_changes(
                read_table(spark, data_dir, "deposits"), old, new
            ),
            pattern_changes.transfer_changes(*books, old, new),
        ]
    )
