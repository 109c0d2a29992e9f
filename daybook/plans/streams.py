"""Streaming jobs that process all available files in a data folder and then stop.

When rerun with the same ``output_dir``, a job reads only the files added since its last run.
To run a job continuously, start it from ``daybook.streaming`` with a trigger interval.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from daybook.concurrency import for_each
from daybook.period import Period
from daybook.policy import BILLING_PERIOD, EXCLUDED_EVENTS, Patterns
from daybook.sources.arrivals import FILES_PER_BATCH
from daybook.sources.tables import read_table, read_tables, stream_table
from daybook.sources.workspace import resolve_output_folder
from daybook.streaming.bank import (
    stream_clearing_notices,
    stream_daily_totals,
    follow_reconciliation,
)
from daybook.streaming.billing import stream_debts, stream_deductions
from daybook.streaming.edits import stream_category_totals
from daybook.streaming.inbox import stream_inbox


def load_inbox(
    spark: SparkSession,
    inbox: str,
    output_dir: str,
    headers: Mapping[str, Mapping[str, str]] | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest new CSV exports from a folder, routing each to the sheet that matches its headers.

    The output folder becomes a data folder with the four sheets. Its ``quarantine`` table lists the
    rejected files. Returns the sheet and cells of every loaded row.
    """
    return stream_inbox(
        spark, inbox, output_dir, headers, None, files_per_batch
    ).when_finished()


def stream_bank_daily_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update daily inflows, outflows and closing balances."""
    folder = resolve_output_folder(spark, output_dir, "daily-totals")
    [statement] = _read_streams(spark, data_dir, folder, "bank_statement")
    return stream_daily_totals(statement, folder).when_finished()


def stream_reconciliation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the reconciliation differences."""
    folder = resolve_output_folder(spark, output_dir, "reconciliation")
    streams = _read_streams(spark, data_dir, folder, "cash_book", "bank_statement")
    return follow_reconciliation(*streams, folder).when_finished()


def stream_cleared_entries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append a clearing notice for each entry newly matched to its statement line."""
    folder = resolve_output_folder(spark, output_dir, "clearing")
    streams = _read_streams(spark, data_dir, folder, "cash_book", "bank_statement")
    return stream_clearing_notices(*streams, folder).when_finished()


def stream_ticket_deductions(
    spark: SparkSession,
    data_dir: str,
    period: Period = BILLING_PERIOD,
    excluded_events: Sequence[int] = EXCLUDED_EVENTS,
    output_dir: str | None = None,
    patterns: Patterns = Patterns(),
) -> DataFrame:
    """Incrementally update each user's barcode deduction from ticket purchases."""
    folder = resolve_output_folder(spark, output_dir, "deductions")
    [purchases] = _read_streams(spark, data_dir, folder, "purchases")
    lookups = read_tables(spark, data_dir, ["event_options", "ticket_events"])
    job = stream_deductions(
        purchases, *lookups, period, excluded_events, folder, patterns=patterns
    )
    return job.when_finished()


def stream_member_debts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update member debts from charges, payments and membership snapshots."""
    folder = resolve_output_folder(spark, output_dir, "debts")
    streams = _read_streams(spark, data_dir, folder, "previous_bills", "members")
    return stream_debts(*streams, folder).when_finished()


def stream_edited_category_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update monthly category totals from cash book edits."""
    cash_book = read_table(spark, data_dir, "cash_book")
    folder = resolve_output_folder(spark, output_dir, "category-totals")
    [edits] = _read_streams(spark, data_dir, folder, "cash_book_edits")
    return stream_category_totals(cash_book, edits, folder).when_finished()


def _read_streams(
    spark: SparkSession, data_dir: str, folder: str, *names: str
) -> list[DataFrame]:
    return for_each(
        spark, lambda n: stream_table(spark, data_dir, n, job_folder=folder), names
    )
