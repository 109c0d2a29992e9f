"""Allocate batched and instalment payments to the entries they settle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, struct, when

from daybook.accounts.ledger import prepare_ledger
from daybook.functions.money import MONEY
from daybook.operators.cleaning import add_pushdown_barrier
from daybook.operators.ordering import with_previous_values, running_totals
from daybook.operators.selection import filter_valid_keys
from daybook.operators.skew import find_hot_keys
from daybook.operators.totals import union_tables


def allocate_payments(cash_book: DataFrame, bank: DataFrame) -> DataFrame:
    """Allocate each statement line to the entries with the same bank id, oldest first (FIFO).

    Inflows and outflows are allocated separately. Running totals map entries and lines to two
    series of consecutive intervals starting at zero. Each interval is matched to the most recently
    started interval of the other series, if they overlap. This yields at most one row per entry or
    line rather than one per possible pair.
    """
    group_keys = ["bank_id", "inward"]
    ledger = prepare_ledger(filter_valid_keys(cash_book, "bank_id"), bank)
    movements = union_tables(
        [
            ledger.select(
                "bank_id", "entry_id", "accounting_date", col("delta").alias("value")
            ),
            bank.select(
                "bank_id", "bank_order", "txn_date", col("account_gain").alias("value")
            ),
        ]
    )
    linked = filter_valid_keys(movements, "bank_id")
    bank_ids = cash_book.select("bank_id").union(bank.select("bank_id")).dropna()
    has_hot_keys = bool(find_hot_keys(bank_ids, ["bank_id"]))
    value = col("value")
    abs_value = F.abs("value")
    is_entry = isnotnull("entry_id")

    with_totals = running_totals(
        add_pushdown_barrier(linked, "value")
        .filter(value != 0)
        .withColumn("inward", value > 0),
        {
            "entries_end": when(is_entry, abs_value),
            "lines_end": when(~is_entry, abs_value),
        },
        order=["accounting_date", "entry_id", "bank_order"],
        by=group_keys,
        split_groups=has_hot_keys,
    )
    end = when(is_entry, col("entries_end")).otherwise(col("lines_end"))
    intervals = with_totals.select(
        *group_keys,
        (end - abs_value).alias("start"),
        when(is_entry, struct("entry_id", end.alias("end"))).alias("entry"),
        when(~is_entry, struct("bank_order", "txn_date", end.alias("end"))).alias(
            "line"
        ),
    )
    with_previous = with_previous_values(
        intervals,
        {"last_entry": "entry", "last_line": "line"},
        order=["start", isnull("entry")],
        by=group_keys,
        split_groups=has_hot_keys,
    )
    entry = coalesce("entry", "last_entry")
    line = coalesce("line", "last_line")
    overlap = _strict_least(entry["end"], line["end"]) - col("start")
    return with_previous.filter(overlap > 0).select(
        "bank_id",
        entry["entry_id"].alias("entry_id"),
        line["bank_order"].alias("bank_order"),
        line["txn_date"].alias("txn_date"),
        when(col("inward"), overlap).otherwise(-overlap).cast(MONEY).alias("allocated"),
    )


def _strict_least(first: Column, second: Column) -> Column:
    """Return the smaller value. Unlike ``least``, return null if either input is null."""
    return when(first < second, first).when(first >= second, second)
