"""Fiscal year-end close: the full run, multi-year backfills and individual reports."""

import logging
import operator
from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from daybook.accounts import (
    annual_reports,
    balances,
    journal,
    listings,
    schedules,
    trends,
)
from daybook.accounts.ledger import (
    aggregate_ledger,
    period_ledger,
    prepare_bank,
    prepare_ledger,
)
from daybook.accounts.reconciliation import reconcile
from daybook.concurrency import for_each
from daybook.operators.calendars import day_calendar, listed_dates, month_calendar
from daybook.operators.skew import ensure_parallelism
from daybook.operators.totals import union_tables
from daybook.period import Period
from daybook.plans.books import (
    BOOKS,
    annual_ledger,
    read_ledger_inputs,
    read_books,
    typed_bank_statement,
)
from daybook.policy import (
    ANNUAL_YEAR,
    FIRST_YEAR_ON_RECORD,
    LAST_YEAR_ON_RECORD,
    YEARS_ON_RECORD,
)
from daybook.sources import folders
from daybook.sources.reports import (
    Report,
    is_complete,
    publish_parts,
    read_manifest,
    write_reports,
)
from daybook.sources.tables import require_columns, write_table
from daybook.sources.workspace import Stage, freeze, resolve_output_folder, staging

log = logging.getLogger(__name__)


def annual_accounts_run(
    spark: SparkSession,
    data_dir: str,
    period: Period = ANNUAL_YEAR,
    cutoff: date | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Close a fiscal year: reconcile the books, write the twenty reports, return their manifest.

    Reconciliation differences are written to ``checks/bank_reconciliation`` and logged, but do
    not stop the run.
    """
    folder = resolve_output_folder(spark, output_dir, "annual-accounts")
    with staging(spark) as stage:
        ledger, bank = _stage_books(spark, data_dir, stage)
        parts = annual_reports.parts(
            ledger, bank, period, cutoff or period.history_cutoff
        )
        steps = [
            partial(publish_parts, spark, parts, folder),
            partial(_report_differences, ledger, bank, folder),
        ]
        manifest, _ = for_each(spark, operator.call, steps)
        return manifest


def annual_accounts_backfill(
    spark: SparkSession,
    data_dir: str,
    first_year: int = FIRST_YEAR_ON_RECORD,
    last_year: int = LAST_YEAR_ON_RECORD,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill several fiscal years, each into its own directory, skipping completed years.

    Reading, joining and reconciling the sheets and sorting the entries happen once for all years.
    """
    if first_year > last_year:
        raise ValueError(
            f"There are no fiscal years from {first_year} through {last_year}"
        )
    root = resolve_output_folder(spark, output_dir, "annual-backfill")
    year_dirs = {
        year: folders.child(root, str(year))
        for year in range(first_year, last_year + 1)
    }
    if pending_years := [
        year for year in year_dirs if not is_complete(spark, year_dirs[year])
    ]:
        with staging(spark) as stage:
            ledger, bank = _stage_books(spark, data_dir, stage)
            _report_differences(ledger, bank, root)
            earliest_period = Period.fiscal_year(pending_years[0])
            history = listings.all_transactions(ledger, earliest_period.history_cutoff)
            for year in pending_years:
                period = Period.fiscal_year(year)
                parts = annual_reports.parts(
                    ledger, bank, period, period.history_cutoff, history
                )
                publish_parts(spark, parts, year_dirs[year])
    return union_tables(
        read_manifest(spark, folder).select(lit(year).alias("fiscal_year"), "*")
        for year, folder in year_dirs.items()
    )


def general_journal_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the books as a double-entry journal, and write and return each year's trial balance."""
    require_columns(spark, data_dir, BOOKS)
    folder = resolve_output_folder(spark, output_dir, "general-journal")
    postings = write_table(
        journal.postings(annual_ledger(spark, data_dir)), folder, "journal"
    )
    return write_table(journal.trial_balance(postings), folder, "trial_balance")


def all_transactions_report(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = ANNUAL_YEAR.history_cutoff,
    output_dir: str | None = None,
) -> DataFrame:
    """Write and return every entry after the history cutoff, in date order."""
    lines = listings.all_transactions(annual_ledger(spark, data_dir), cutoff)
    _write(spark, annual_reports.of_all_transactions(lines), output_dir)
    return lines


def bank_records_report(
    spark: SparkSession,
    data_dir: str,
    start: date = ANNUAL_YEAR.start,
    output_dir: str | None = None,
) -> DataFrame:
    """Write and return the bank statement lines from ``start`` onwards, in statement order."""
    lines = listings.bank_records(typed_bank_statement(spark, data_dir), start)
    _write(spark, annual_reports.of_bank_records(lines), output_dir)
    return lines


def transactions_by_category(
    spark: SparkSession,
    data_dir: str,
    period: Period = ANNUAL_YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the year's entries pivoted by category, and return them in long format."""
    ledger = period_ledger(*read_ledger_inputs(spark, data_dir), period)
    # Checkpoint first: sorting reads its input twice, which would recompute the join.
    lines = listings.transactions_by_category(freeze(ledger), period)
    _write(spark, annual_reports.of_transactions_by_category(lines), output_dir)
    return lines


def income_expenditure_overviews(
    spark: SparkSession,
    data_dir: str,
    period: Period = ANNUAL_YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Write and return the year's income and expenditure by category."""
    aggregated_ledger = aggregate_ledger(*read_ledger_inputs(spark, data_dir))
    totals = freeze(listings.overviews(aggregated_ledger, period))
    _write(spark, annual_reports.of_overviews(totals), output_dir)
    return totals


def year_end_balance_sheets(
    spark: SparkSession,
    data_dir: str,
    period: Period = ANNUAL_YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Write and return the year's opening and closing balance sheets."""
    boundary_dates = listed_dates(spark, [period.start, period.end])
    sheets = freeze(
        balances.balance_sheet(_compute_positions(spark, data_dir, boundary_dates))
    )
    _write(spark, annual_reports.of_year_ends(sheets, period), output_dir)
    return sheets


def monthly_balance_sheet(
    spark: SparkSession,
    data_dir: str,
    period: Period = ANNUAL_YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Write and return each month's flows with its opening and closing balance sheets."""
    positions = _compute_positions(spark, data_dir, month_calendar(spark, period))
    monthly_balances = freeze(balances.monthly_balance_sheet(positions))
    _write(spark, annual_reports.of_months(monthly_balances), output_dir)
    return monthly_balances


def daily_balance_sheet(
    spark: SparkSession, data_dir: str, period: Period = YEARS_ON_RECORD
) -> DataFrame:
    """Return each day's opening balance sheet, plus the period's closing balance sheet."""
    return balances.balance_sheet(
        _compute_positions(spark, data_dir, day_calendar(spark, period))
    )


def monthly_cash_flow(
    spark: SparkSession, data_dir: str, period: Period = YEARS_ON_RECORD
) -> DataFrame:
    """Return income, expenditure and net for every month of the period, including empty months."""
    return trends.cash_flow(
        aggregate_ledger(*read_ledger_inputs(spark, data_dir)), period
    )


def entry_timing(
    spark: SparkSession, data_dir: str, period: Period = ANNUAL_YEAR
) -> DataFrame:
    """Return entries overlapping the year, classifying each date as before, during or after it."""
    overlapping_entries = schedules.overlapping(annual_ledger(spark, data_dir), period)
    return schedules.classify_periods(overlapping_entries, period)


def boundary_crossing_entries(
    spark: SparkSession,
    data_dir: str,
    period: Period = ANNUAL_YEAR,
    cutoff: date | None = None,
) -> DataFrame:
    """Return entries that accrue in one fiscal year but are settled in another."""
    ledger = annual_ledger(spark, data_dir)
    return schedules.boundary_crossing(ledger, period, cutoff or period.history_cutoff)


def debtor_creditor_schedules(
    spark: SparkSession,
    data_dir: str,
    period: Period = ANNUAL_YEAR,
    cutoff: date | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write and return the unpaid items, debtors and creditors at the start and end of the year."""
    crossing_entries = boundary_crossing_entries(spark, data_dir, period, cutoff)
    return _write_schedules(
        crossing_entries, schedules.DEBTORS_AND_CREDITORS, output_dir
    )


def prepayment_schedules(
    spark: SparkSession,
    data_dir: str,
    period: Period = ANNUAL_YEAR,
    cutoff: date | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write and return prepayments: items handled a fiscal year before the one they accrue in."""
    crossing_entries = boundary_crossing_entries(spark, data_dir, period, cutoff)
    return _write_schedules(crossing_entries, schedules.PREPAYMENTS, output_dir)


def in_transit_schedules(
    spark: SparkSession,
    data_dir: str,
    period: Period = ANNUAL_YEAR,
    cutoff: date | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write and return items handled but not cleared, or vice versa, at the start of the year."""
    crossing_entries = boundary_crossing_entries(spark, data_dir, period, cutoff)
    return _write_schedules(crossing_entries, schedules.IN_TRANSIT, output_dir)


def schedule_omissions(
    spark: SparkSession,
    data_dir: str,
    period: Period = ANNUAL_YEAR,
    cutoff: date | None = None,
) -> DataFrame:
    """Return open items included in the balance sheets but missing from the unpaid schedules."""
    ledger = annual_ledger(spark, data_dir)
    return schedules.omissions(ledger, period, cutoff or period.history_cutoff)


def _stage_books(
    spark: SparkSession, data_dir: str, stage: Stage
) -> tuple[DataFrame, DataFrame]:
    """Stage and return the ledger and the typed bank statement, parsing each sheet once."""
    require_columns(spark, data_dir, BOOKS)
    cash_book, statement = read_books(spark, data_dir)
    bank = stage(prepare_bank(ensure_parallelism(statement, "bank_order")))
    return stage(prepare_ledger(ensure_parallelism(cash_book, "entry_id"), bank)), bank


def _report_differences(ledger: DataFrame, bank: DataFrame, folder: str) -> None:
    spark = ledger.sparkSession
    checks_dir = folders.child(folder, "checks")
    [result] = write_reports(
        spark, {"bank_reconciliation": Report(reconcile(ledger, bank))}, checks_dir
    )
    if result["row_count"]:
        log.warning(
            "%d bank ids do not reconcile; see %s", result["row_count"], checks_dir
        )


def _compute_positions(
    spark: SparkSession, data_dir: str, dates: DataFrame
) -> DataFrame:
    cash_book, bank = read_ledger_inputs(spark, data_dir)
    return balances.positions_at(prepare_ledger(cash_book, bank), bank, dates)


def _write_schedules(
    crossing_entries: DataFrame,
    specs: Mapping[str, schedules.Schedule],
    output_dir: str | None,
) -> DataFrame:
    lines = schedules.list_schedules(freeze(crossing_entries), specs)
    _write(
        crossing_entries.sparkSession,
        annual_reports.of_schedules(lines, list(specs)),
        output_dir,
    )
    return lines


def _write(
    spark: SparkSession, reports: Mapping[str, Report], output_dir: str | None
) -> None:
    write_reports(
        spark, reports, resolve_output_folder(spark, output_dir, "annual-reports")
    )
