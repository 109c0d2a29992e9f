"""Reports based only on the bank statement, treated as a single account in statement order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, max_by, min_by, struct, when

from daybook.functions.money import TOTAL, total_in, total_out
from daybook.operators.cleaning import add_pushdown_barrier
from daybook.operators.ordering import with_previous_values, running_totals
from daybook.operators.selection import filter_valid_keys


def daily_totals(bank: DataFrame) -> DataFrame:
    """Compute daily line count, money in, money out and closing balance. Supports streaming."""
    balance_order = when(col("balance").isNotNull(), col("bank_order"))
    return bank.groupBy("txn_date").agg(
        count("*").alias("line_count"),
        total_in("account_gain").alias("money_in"),
        total_out("account_gain").alias("money_out"),
        max_by("balance", balance_order).alias("closing_balance"),
    )


def find_balance_breaks(bank: DataFrame) -> DataFrame:
    """Find lines that break the running balance, indicating a missing or duplicate line."""
    lines = with_previous_values(
        bank.drop("bank_id", "txn_description"),
        {"previous": struct("bank_order", "balance")},
        order=["bank_order"],
    )
    expected = col("previous.balance") + col("account_gain")
    return lines.filter(col("balance") != expected).select(
        "bank_order",
        col("previous.bank_order").alias("previous_order"),
        "txn_date",
        "balance",
        expected.cast(TOTAL).alias("expected_balance"),
        (col("balance") - expected).cast(TOTAL).alias("difference"),
    )


def find_overdrafts(bank: DataFrame) -> DataFrame:
    """Find runs of consecutive lines with a negative balance, ignoring null balances.

    ``ended`` is the date of the first subsequent line that is not overdrawn.
    """
    is_overdrawn = col("balance") < 0
    in_credit = (~is_overdrawn).cast("int")

    def when_overdrawn(column: str) -> Column:
        return when(is_overdrawn, col(column))

    lines = add_pushdown_barrier(
        bank.select("bank_order", "txn_date", "balance"), "balance"
    )
    with_counts = running_totals(
        filter_valid_keys(lines, "balance"), {"so_far": in_credit}, ["bank_order"]
    )
    # Gaps and islands: an overdraft and the line ending it share a count of prior lines in credit.
    return (
        with_counts.groupBy((col("so_far") - in_credit).alias("spell"))
        .agg(
            F.min("bank_order").alias("first_order"),
            F.max(when_overdrawn("bank_order")).alias("last_order"),
            count_if(is_overdrawn).alias("line_count"),
            F.min("balance").alias("lowest_balance"),
            min_by("txn_date", "bank_order").alias("started"),
            F.max(when(~is_overdrawn, col("txn_date"))).alias("ended"),
        )
        .filter(col("line_count") > 0)
        .drop("spell")
    )
