"""Management reports: multi-year results, counterparty analysis and approximate statistics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daybook.accounts import counterparties, estimates, trends
from daybook.accounts.ledger import aggregate_ledger, unsettled_ledger
from daybook.incremental.edits import before_and_after
from daybook.plans.books import (
    annual_ledger,
    read_ledger_inputs,
    typed_bank_statement,
    typed_cash_book,
)
from daybook.policy import ANNUAL_YEAR
from daybook.sources.tables import read_table, read_tables, write_table
from daybook.sources.workspace import resolve_output_folder


def multi_year_category_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum income, expenditure and net by category and fiscal year, with yearly and grand totals."""
    return trends.category_accounts(
        aggregate_ledger(*read_ledger_inputs(spark, data_dir))
    )


def monthly_category_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's net result, pivoted by month of the fiscal year."""
    return trends.month_crosstab(aggregate_ledger(*read_ledger_inputs(spark, data_dir)))


def settlement_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return percentiles of days to payment, per fiscal year and payment method."""
    return trends.settlement_lags(annual_ledger(spark, data_dir))


def restated_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effect of later cash book edits on each year's category totals."""
    versions = before_and_after(
        *read_tables(spark, data_dir, ["cash_book", "cash_book_edits"])
    )
    bank = typed_bank_statement(spark, data_dir)
    return trends.restatements(
        aggregate_ledger(versions, bank, keep=["in_before", "in_after"])
    )


def aged_open_items(
    spark: SparkSession, data_dir: str, as_of: date = ANNUAL_YEAR.end
) -> DataFrame:
    """Return each counterparty's aged receivables and payables as of a date."""
    ledger = unsettled_ledger(*read_ledger_inputs(spark, data_dir), as_of)
    return counterparties.age_open_items(ledger, as_of)


def counterparty_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a statement of account per counterparty, with the running outstanding balance."""
    return counterparties.statements_of_account(annual_ledger(spark, data_dir))


def top_counterparties(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return the largest payers and payees of each fiscal year."""
    return counterparties.largest_counterparties(annual_ledger(spark, data_dir), top_n)


def counterparty_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each counterparty name variant to its canonical name for reporting."""
    return counterparties.group_name_variants(read_table(spark, data_dir, "cash_book"))


def approx_distinct_counterparties(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write counterparty sketches per category and year, and estimate distinct counts from them."""
    sketches = estimates.counterparty_sketches(annual_ledger(spark, data_dir))
    folder = resolve_output_folder(spark, output_dir, "counterparty-sketches")
    return estimates.distinct_counterparties(
        write_table(sketches, folder, "counterparty_sketches")
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate entry amount quantiles per category, for setting approval limits."""
    return estimates.amount_quantiles(typed_cash_book(spark, data_dir))


def approx_frequent_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counterparties with a significant share of all entries, with estimated counts."""
    return estimates.frequent_counterparties(read_table(spark, data_dir, "cash_book"))
