"""Streaming jobs over the bank statement and the cash book."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import equal_null

from daybook.accounts.ledger import prepare_bank, prepare_entries
from daybook.accounts.reconciliation import cleared_pairs, join_totals
from daybook.accounts.statement import daily_totals
from daybook.operators.cleaning import add_pushdown_barrier
from daybook.operators.selection import filter_to_batch_range, filter_valid_keys
from daybook.operators.totals import union_tables
from daybook.sources.workspace import freeze
from daybook.streaming.live import (
    LiveResult,
    upsert_aggregate_stream,
    start,
    create_table_like,
)


def stream_daily_totals(
    statement: DataFrame, folder: str, every: str | None = None
) -> LiveResult:
    """Maintain each day's money in, money out and closing balance, with one state row per day."""
    return upsert_aggregate_stream(
        daily_totals(prepare_bank(statement)), ["txn_date"], folder, every
    )


def follow_reconciliation(
    cash_book: DataFrame, statement: DataFrame, folder: str, every: str | None = None
) -> LiveResult:
    """Maintain the bank ids whose totals differ between sheets, deleting each once reconciled."""
    totals_df = join_totals(prepare_entries(cash_book), prepare_bank(statement))
    is_reconciled = equal_null("account_transaction", "bank_transaction")
    return upsert_aggregate_stream(
        totals_df, ["bank_id"], folder, every, delete_where=is_reconciled
    )


def stream_clearing_notices(
    cash_book: DataFrame, statement: DataFrame, folder: str, every: str | None = None
) -> LiveResult:
    """Emit a notice for each entry and statement line sharing a bank id once both have arrived.

    Either side may arrive arbitrarily late. A stream-stream join would buffer all these rows in
    executor state, with a hot key's rows in a single partition. They are kept in a stored table
    instead, and each micro-batch is matched against it with a regular batch join.
    """
    entries_df = prepare_entries(cash_book).select(
        "bank_id", "entry_id", "processed", "delta"
    )
    lines_df = prepare_bank(statement).select(
        "bank_id", "bank_order", "txn_date", "account_gain"
    )
    combined_df = union_tables(
        filter_valid_keys(add_pushdown_barrier(df, date_column), "bank_id", date_column)
        for df, date_column in [(entries_df, "processed"), (lines_df, "txn_date")]
    )
    keys = ["entry_id", "bank_order"]
    state_table = create_table_like(
        combined_df, folder, "arrived", keys, bucket_by=["bank_id"]
    )

    def match_pairs(entry_source_df: DataFrame, line_source_df: DataFrame) -> DataFrame:
        return cleared_pairs(
            filter_valid_keys(entry_source_df, "entry_id"),
            filter_valid_keys(line_source_df, "bank_order"),
        )

    empty_df = state_table.read().limit(0)
    notices_table = create_table_like(
        match_pairs(empty_df, empty_df), folder, "result", keys
    )

    def process_batch(batch_df: DataFrame, version: int) -> None:
        new_df = freeze(batch_df)
        existing_df = filter_to_batch_range(
            state_table.read(near=new_df), new_df, "bank_id"
        )
        # Write the notices first, so that a replay does not find this batch in ``state_table``.
        notices_table.upsert(
            union_tables(
                [
                    match_pairs(new_df, union_tables([existing_df, new_df])),
                    match_pairs(existing_df, new_df),
                ]
            ),
            version,
        )
        state_table.upsert(new_df, version)

    return LiveResult(
        start(combined_df, process_batch, folder, every), notices_table.read
    )
