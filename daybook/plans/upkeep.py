"""Jobs that update the books, by full refresh or by incremental merge into a stored table."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull

from daybook.accounts import carry_forward
from daybook.accounts.ledger import (
    LEDGER_DATES,
    prepare_bank,
    prepare_entries,
    prepare_ledger,
)
from daybook.accounts.matching import link_open_items
from daybook.concurrency import for_each
from daybook.incremental.deliveries import StoredLedger
from daybook.incremental.downloads import StoredStatement, deduplicate_statement
from daybook.incremental.edits import StoredCashBook, edited_cash_book
from daybook.operators.skew import ensure_parallelism
from daybook.operators.totals import union_tables
from daybook.plans.books import BOOKS, typed_bank_statement
from daybook.policy import ANNUAL_YEAR
from daybook.sources import folders
from daybook.sources.reports import Report, write_reports
from daybook.sources.sheets import ROW_ID_COLUMNS
from daybook.sources.tables import (
    read_table,
    read_tables,
    require_columns,
    write_tables_atomically,
)
from daybook.sources.workspace import resolve_output_folder, staging


def books_update_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Prepare the books for closing: apply edits, deduplicate the statement and link open items.

    Each linked entry and line get a bank id not used in any input. The output folder becomes a
    data folder with both tables, written in one atomic commit, plus reports of the remaining open
    items. Returns the new ledger, with each entry's last edit and newly linked statement line.
    """
    table_names = (*BOOKS, "cash_book_edits")
    require_columns(spark, data_dir, table_names)
    cash_book, statement, edits = tables = read_tables(spark, data_dir, table_names)
    [max_bank_id] = (
        union_tables(t.select("bank_id") for t in tables).agg(F.max("bank_id")).first()
    )
    folder = resolve_output_folder(spark, output_dir, "updated-books")
    with staging(spark) as stage:
        updated_dfs = [
            edited_cash_book(cash_book, edits),
            deduplicate_statement(statement),
        ]
        linked_dfs = link_open_items(
            *for_each(spark, stage, updated_dfs), max_bank_id or 0
        )
        cash_book, statement = write_tables_atomically(
            spark, dict(zip(BOOKS, linked_dfs)), folder
        )

    bank = prepare_bank(statement)
    open_item_reports = {
        "unpaid_entries": Report(prepare_entries(cash_book).filter("NOT paid")),
        "unlinked_lines": Report(bank.filter(isnull("bank_id"))),
    }
    write_reports(spark, open_item_reports, folder)
    ledger = prepare_ledger(cash_book, bank, keep=["last_edit_id", "linked_order"])
    lineage_columns = ["entry_id", "last_edit_id", "bank_id", "linked_order"]
    return ledger.select(*lineage_columns, "category", "delta", "paid", *LEDGER_DATES)


def year_end_carry_forward_run(
    spark: SparkSession,
    data_dir: str,
    closing_date: date = ANNUAL_YEAR.end,
    output_dir: str | None = None,
) -> DataFrame:
    """Archive settled transactions from closed years and carry the rest forward to next year.

    The output folder becomes a data folder with both carried-over tables, ``archived_cash_book``,
    ``archived_bank_statement``, ``opening_balances`` and ``row_statuses``, which is also returned.
    They are committed atomically, after validating that every row is stored exactly once, unchanged.
    """
    require_columns(spark, data_dir, BOOKS)
    folder = resolve_output_folder(spark, output_dir, "carried-forward")
    if folders.is_same_path(spark, folder, data_dir):
        raise FileExistsError(
            f"{folder} holds the books to be closed, which must stay as they are"
        )
    inputs = dict(zip(BOOKS, read_tables(spark, data_dir, BOOKS)))

    def validate_outputs(outputs: Mapping[str, DataFrame]) -> None:
        for name, input_df in inputs.items():
            output_df = outputs[name].union(outputs[f"archived_{name}"])
            carry_forward.validate_rows_preserved(
                input_df, output_df, ROW_ID_COLUMNS[name]
            )

    with staging(spark) as stage:
        bank = stage(prepare_bank(inputs["bank_statement"]).drop("txn_description"))
        ledger = prepare_ledger(
            ensure_parallelism(inputs["cash_book"], "entry_id"), bank
        )
        ledger = stage(ledger.drop("description", "counterparty"))
        statuses = stage(carry_forward.row_statuses(ledger, bank, closing_date))

        def add_archive_flag(name: str) -> DataFrame:
            return carry_forward.with_fate(
                inputs[name], statuses, name, ROW_ID_COLUMNS[name], stage
            )

        opening_balances = carry_forward.opening_balances(
            ledger, bank, statuses, closing_date
        )
        tables = {"row_statuses": statuses, "opening_balances": opening_balances}
        for name, flagged_df in zip(BOOKS, for_each(spark, add_archive_flag, BOOKS)):
            tables[name] = flagged_df.filter("NOT is_archived").drop("is_archived")
            tables[f"archived_{name}"] = flagged_df.filter("is_archived").drop(
                "is_archived"
            )
        return write_tables_atomically(spark, tables, folder, validate_outputs)[0]


def apply_edits(spark: SparkSession, data_dir: str, store: str) -> DataFrame:
    """Merge edits into the stored cash book, initialising it from ``data_dir`` if needed."""
    book = StoredCashBook(spark, store)
    if not book.table.exists():
        book.create(read_table(spark, data_dir, "cash_book"))
    book.merge(read_table(spark, data_dir, "cash_book_edits"))
    return book.read()


def apply_delivery(spark: SparkSession, data_dir: str, store: str) -> DataFrame:
    """Update the stored ledger's dates from new statement lines, or create it from both tables."""
    ledger = StoredLedger(spark, store)
    bank = typed_bank_statement(spark, data_dir)
    if ledger.table.exists():
        ledger.merge(bank)
    else:
        ledger.create(read_table(spark, data_dir, "cash_book"), bank)
    return ledger.read()


def apply_download(spark: SparkSession, data_dir: str, store: str) -> DataFrame:
    """Merge the bank statement in ``data_dir`` into the stored statement, deduplicating lines."""
    statement = StoredStatement(spark, store)
    statement.merge(read_table(spark, data_dir, "bank_statement"))
    return statement.read()
