"""Build a double-entry journal and trial balances from the ledger.

An entry's value moves between accounts on each of its three dates: from ``result`` to
``open_items``, then to ``in_transit``, and finally to the bank or payment method account.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, isnotnull, lit, when

from daybook.accounts.audit import filter_nonzero_entries
from daybook.functions.dates import fiscal_year
from daybook.functions.money import TOTAL, total_in, total_out
from daybook.functions.rows import to_struct
from daybook.operators.selection import filter_valid_keys


def postings(ledger: DataFrame) -> DataFrame:
    """Create two offsetting postings per dated movement. Only ``result`` rows have a category."""
    result, open_items, in_transit = map(lit, ["result", "open_items", "in_transit"])
    settlement_account = when(isnotnull("bank_id"), "bank").otherwise(col("pay_method"))
    movements = [
        (col("accounting_date"), open_items, result),
        (when(col("paid"), col("processed_date")), in_transit, open_items),
        (col("payment_date"), settlement_account, in_transit),
    ]
    legs = [
        to_struct(date=posting_date, account=account, amount=amount)
        for posting_date, debit_account, credit_account in movements
        for account, amount in [
            (debit_account, col("delta")),
            (credit_account, -col("delta")),
        ]
    ]
    journal = filter_nonzero_entries(ledger).select(
        "entry_id", "category", inline(array(*legs))
    )
    category = when(col("account") == result, col("category")).alias("category")
    return filter_valid_keys(journal, "date").select(
        "entry_id", "date", "account", category, "amount"
    )


def trial_balance(journal: DataFrame) -> DataFrame:
    """Return opening/closing balances, debits and credits per fiscal year, account and category."""
    yearly_totals = journal.groupBy(
        fiscal_year("date").alias("fiscal_year"), "account", "category"
    ).agg(
        count("*").alias("postings"),
        total_in("amount").alias("debits"),
        total_out("amount").alias("credits"),
    )
    net_movement = col("debits") - col("credits")
    yearly_window = Window.partitionBy("account", "category").orderBy("fiscal_year")
    closing_balance = F.sum(net_movement).over(yearly_window)
    return yearly_totals.select(
        "fiscal_year",
        "account",
        "category",
        "postings",
        (closing_balance - net_movement).cast(TOTAL).alias("opening"),
        "debits",
        "credits",
        closing_balance.cast(TOTAL).alias("closing"),
    )
