"""Incremental updates to the annual ledger as new bank statement lines arrive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnull, lit, when

from daybook.accounts.ledger import LEDGER_COLUMNS, ledger_dates, prepare_entries
from daybook.functions.missing import null_count
from daybook.operators.joins import salted_join
from daybook.operators.selection import filter_to_batch_range, filter_valid_keys
from daybook.operators.sieve import sift
from daybook.operators.skew import will_be_broadcast
from daybook.operators.totals import union_tables
from daybook.sources.stored import StoredTable

# Stored with each entry so its dates can be recomputed without rereading earlier statement lines.
_INTERMEDIATE_COLUMNS = (
    "arose",
    "handled",
    "processed",
    "last_line_date",
    "has_undated_line",
)
_STORED_COLUMNS = (*LEDGER_COLUMNS, "changed", *_INTERMEDIATE_COLUMNS)


class StoredLedger:
    """Persisted annual ledger. Each batch upserts only the affected entries."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = StoredTable(spark, path, ["entry_id"])

    def create(self, cash_book: DataFrame, bank: DataFrame) -> None:
        """Create the ledger from the cash book and current statement lines if it does not exist."""
        bank_dates = _aggregate_bank_dates(bank, "last_line_date", "has_undated_line")
        entries = prepare_entries(cash_book)
        linked = salted_join(
            filter_valid_keys(entries, "bank_id"),
            bank_dates,
            ["bank_id"],
            left_id="entry_id",
        )
        unlinked = entries.filter(isnull("bank_id"))
        ledger = union_tables([linked, unlinked]).withColumns(
            {**_ledger_date_columns(), "changed": lit(False)}
        )
        self.table.create(ledger.select(*_STORED_COLUMNS))

    def merge(self, batch: DataFrame) -> None:
        """Merge typed statement lines, recomputing entry dates from stored state and new lines."""
        bank_dates = _aggregate_bank_dates(batch, "new_date", "new_undated")
        candidates = filter_to_batch_range(self.table.read(), batch, "bank_id")
        if not will_be_broadcast(bank_dates):
            candidates, _ = sift(
                candidates, filter_valid_keys(batch, "bank_id"), ["bank_id"]
            )
        matched = salted_join(
            candidates, bank_dates, ["bank_id"], "inner", left_id="entry_id"
        )
        merged_state = {
            "last_line_date": greatest("last_line_date", "new_date"),
            "has_undated_line": greatest("has_undated_line", "new_undated"),
        }
        affected = matched.filter(_has_changes(merged_state)).withColumns(merged_state)
        changed = col("changed") | _has_changes(_ledger_date_columns())
        updates = affected.withColumns({**_ledger_date_columns(), "changed": changed})
        self.table.upsert(updates.select(*_STORED_COLUMNS))

    def read(self) -> DataFrame:
        """Return the current ledger. ``changed`` flags entries whose dates a merge has updated."""
        return self.table.read().select(*LEDGER_COLUMNS, "changed")


def _aggregate_bank_dates(
    bank: DataFrame, last_date_col: str, has_undated_col: str
) -> DataFrame:
    return (
        filter_valid_keys(bank, "bank_id")
        .groupBy("bank_id")
        .agg(
            F.max("txn_date").alias(last_date_col),
            (null_count("txn_date") > 0).alias(has_undated_col),
        )
    )


def _ledger_date_columns() -> dict[str, Column]:
    return ledger_dates(when(~col("has_undated_line"), col("last_line_date")))


def _has_changes(new_values: dict[str, Column]) -> Column:
    """Return whether any column differs from its new value, using null-safe comparison."""
    return greatest(
        *[~col(name).eqNullSafe(value) for name, value in new_values.items()]
    )
