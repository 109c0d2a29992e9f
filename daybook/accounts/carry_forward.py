"""Determine which rows to archive and which to carry forward at year-end close.

A bank transaction is archived with all its entries and lines or not at all. The carried-forward
sheets therefore reconcile exactly as the originals did, and show the same open items from the
closing date onward.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    greatest,
    isnull,
    lit,
    pmod,
    shiftright,
    struct,
    to_json,
    when,
    xxhash64,
)

from daybook.accounts.balances import positions_at
from daybook.accounts.ledger import LEDGER_DATES
from daybook.accounts.reconciliation import reconcile
from daybook.operators.calendars import listed_dates
from daybook.operators.joins import salted_join
from daybook.operators.selection import filter_valid_keys
from daybook.operators.sieve import sift
from daybook.sources.workspace import Stage, store

ARCHIVED = "archived"

_CHECKSUM_BUCKETS = 1024


class RowMismatchError(RuntimeError):
    """Raised when the union of carried-forward and archived rows differs from the source sheet."""


def row_statuses(ledger: DataFrame, bank: DataFrame, closing_date: date) -> DataFrame:
    """Return ``sheet``, ``row_id``, ``bank_id``, ``amount`` and ``status`` per entry and line.

    The status is the first applicable reason to carry the row forward: ``open`` if it is unpaid or
    unlinked, ``undated`` if a date is null, ``current`` if a date is on or after the closing date,
    ``unreconciled`` if its bank id does not reconcile, or ``linked`` if another row with its bank
    id is carried forward. Otherwise it is ``archived``. Both inputs are read several times, so they
    should be materialized.
    """

    def get_carry_reason(is_open: Column, date_columns: Sequence[str]) -> Column:
        return (
            when(is_open, "open")
            .when(greatest(lit(False), *map(isnull, date_columns)), "undated")
            .when(array_max(array(*date_columns)) >= closing_date, "current")
        )

    entry_reason = get_carry_reason(~col("paid"), LEDGER_DATES)
    line_reason = get_carry_reason(isnull("bank_id"), ["txn_date"])
    entries = ledger.select(
        lit("cash_book"), "entry_id", "bank_id", "delta", entry_reason
    )
    lines = bank.select(
        lit("bank_statement"), "bank_order", "bank_id", "account_gain", line_reason
    )
    rows = entries.union(lines).toDF("sheet", "row_id", "bank_id", "amount", "status")

    unreconciled = reconcile(ledger, bank).select(
        "bank_id", lit(True).alias("disagrees")
    )
    carried = filter_valid_keys(rows, "bank_id", "status").select("bank_id", lit(False))
    retained_ids = (
        unreconciled.union(carried)
        .groupBy("bank_id")
        .agg(F.max("disagrees").alias("disagrees"))
    )
    bank_id_reason = when(col("disagrees"), "unreconciled").when(
        ~col("disagrees"), "linked"
    )
    status = coalesce("status", bank_id_reason, lit(ARCHIVED))
    joined = salted_join(rows, retained_ids, ["bank_id"], left_id="row_id")
    return joined.withColumn("status", status).drop("disagrees")


def with_fate(
    rows: DataFrame, statuses: DataFrame, sheet: str, row_id: str, stage: Stage = store
) -> DataFrame:
    """Add an ``is_archived`` flag to each row of a sheet.

    Only carry-forward candidates are joined to their statuses and materialized by ``stage``.
    """
    flags = _archive_flags(statuses, sheet, row_id)
    candidates, archived = sift(rows, flags.filter("NOT is_archived"), [row_id])
    flagged = stage(candidates.join(flags, row_id))
    return flagged.unionByName(archived.withColumn("is_archived", lit(True)))


def opening_balances(
    ledger: DataFrame, bank: DataFrame, statuses: DataFrame, closing_date: date
) -> DataFrame:
    """Return one row with the closing date's ``bank_balance`` and the archived ``cash_in_hand``."""
    cash = ledger.filter(col("pay_method") == "cash")
    archived = cash.join(
        _archive_flags(statuses, "cash_book", "entry_id"), "entry_id"
    ).filter("is_archived")
    positions = positions_at(
        archived, bank, listed_dates(ledger.sparkSession, [closing_date])
    )
    return positions.select("as_of", "bank_balance", "cash_in_hand")


def validate_rows_preserved(sheet: DataFrame, stored: DataFrame, row_id: str) -> None:
    """Raise ``RowMismatchError`` unless ``stored`` matches ``sheet``, including duplicate counts.

    Row hashes are counted and summed per bucket to avoid shuffling rows. Only a bucket with a
    checksum mismatch is searched for the offending row.
    """
    row_hash = xxhash64(to_json(struct(*sheet.columns))).alias("cells")
    hashes = sheet.select(row_id, row_hash, lit(-1)).union(
        stored.select(row_id, row_hash, lit(1))
    )
    hashes = hashes.toDF(row_id, "cells", "copies")
    bucket = pmod("cells", lit(_CHECKSUM_BUCKETS))
    checksum_terms = [
        lit(1),
        shiftright("cells", 32),
        col("cells").bitwiseAND((1 << 32) - 1),
    ]
    differs = greatest(
        *[F.sum(term * col("copies")) != 0 for term in checksum_terms]
    ).alias("differs")
    if (
        mismatched_bucket := hashes.groupBy(bucket)
        .agg(differs)
        .filter("differs")
        .first()
    ):
        count_diffs = (
            hashes.filter(bucket == mismatched_bucket[0])
            .groupBy(row_id, "cells")
            .sum("copies")
        )
        mismatch = count_diffs.filter(col("sum(copies)") != 0).first()
        raise RowMismatchError(
            f"The row with {row_id} {mismatch[row_id]} is not stored exactly once"
        )


def _archive_flags(statuses: DataFrame, sheet: str, row_id: str) -> DataFrame:
    is_archived = (col("status") == ARCHIVED).alias("is_archived")
    sheet_statuses = statuses.filter(col("sheet") == sheet)
    return sheet_statuses.select(col("row_id").alias(row_id), is_archived)
