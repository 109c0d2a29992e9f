"""Tests that streaming results match batch results regardless of arrival order or interruptions."""

import random

import pytest

from daybook.plans import books, sql, streams
from daybook.sources.stored import StoredTable
from daybook.sources.tables import stream_table
from daybook.streaming.bank import follow_reconciliation
from tests.support import append_parquet_file, to_multiset, write_tables

STREAMED_TABLES = {
    streams.stream_bank_daily_totals: ["bank_statement"],
    streams.stream_reconciliation: ["cash_book", "bank_statement"],
    streams.stream_cleared_entries: ["cash_book", "bank_statement"],
    streams.stream_ticket_deductions: ["purchases"],
    streams.stream_member_debts: ["previous_bills", "members"],
    streams.stream_edited_category_totals: ["cash_book_edits"],
}


def fail_after_each_write(monkeypatch):
    """Inject a failure after each successful upsert, before the stream commits the micro-batch."""
    original_upsert = StoredTable.upsert

    def upsert_and_fail(table, *args, **kwargs):
        if original_upsert(table, *args, **kwargs):
            raise OSError("stopped by the test")
        return False

    monkeypatch.setattr(StoredTable, "upsert", upsert_and_fail)


def test_running_stream_removes_reconciled_bank_id(spark, tmp_path):
    data_dir = tmp_path / "in"
    entry = {"entry_id": 1, "bank_id": 5, "entry_type": "income", "amount": "£3"}
    write_tables(data_dir, {"cash_book": [entry]})
    source_dfs = [
        stream_table(spark, data_dir, name, 1)
        for name in ("cash_book", "bank_statement")
    ]
    live_table = follow_reconciliation(
        *source_dfs, tmp_path / "out", every="200 milliseconds"
    )
    try:
        live_table.query.processAllAvailable()
        assert live_table.read().collect() == [(5, 3, None)]
        assert list(tmp_path.rglob("*.changelog")) and not list(
            tmp_path.rglob("*.delta")
        )
        assert (
            spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
        )
        append_parquet_file(
            data_dir,
            "bank_statement",
            [{"bank_order": 1, "bank_id": 5, "credit": "3.00"}],
        )
        live_table.query.processAllAvailable()
        assert live_table.read().isEmpty()
    finally:
        live_table.query.stop()


def test_csv_exports_can_be_streamed(spark, example_dir):
    streamed_df = streams.stream_reconciliation(spark, example_dir)
    assert to_multiset(streamed_df) == to_multiset(
        books.bank_reconciliation(spark, example_dir)
    )
