"""Counterparty reports: aged balances, statements of account, rankings and name variants."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    desc,
    inline,
    lit,
    min_by,
    row_number,
    struct,
)

from daybook.accounts.balances import open_at
from daybook.accounts.ledger import exclude_internal
from daybook.accounts.trends import with_fiscal_year
from daybook.functions.money import side_of, total, total_where
from daybook.functions.rows import to_struct
from daybook.functions.text import normalise_name, short_key
from daybook.operators.cleaning import add_pushdown_barrier
from daybook.operators.joins import salted_join
from daybook.operators.linking import build_one_edit_edges, with_component_id
from daybook.operators.ordering import running_totals
from daybook.operators.selection import project, filter_valid_keys
from daybook.sources.workspace import freeze


def age_open_items(ledger: DataFrame, as_of: date) -> DataFrame:
    """Return debtor and creditor balances at ``as_of``, bucketed by days since accounting date."""
    age_days = datediff(lit(as_of), "accounting_date")
    amount = F.abs("delta")
    return (
        add_pushdown_barrier(ledger, "delta")
        .filter(open_at(as_of))
        .groupBy(side_of("delta", "debtors", "creditors").alias("side"), "counterparty")
        .agg(
            count("*").alias("entries"),
            total_where(age_days <= 30, amount).alias("days_1_30"),
            total_where(age_days.between(31, 60), amount).alias("days_31_60"),
            total_where(age_days.between(61, 90), amount).alias("days_61_90"),
            total_where(age_days > 90, amount).alias("days_over_90"),
            total(amount).alias("total"),
        )
    )


def statements_of_account(ledger: DataFrame) -> DataFrame:
    """List each counterparty's charges and payments by date, with the ``outstanding`` balance.

    An entry is ``accrued`` on its accounting date and ``settled`` on its payment date. A positive
    outstanding balance means that the counterparty owes the society.
    """
    movement_structs = array(
        to_struct(
            movement=lit("accrued"), movement_date="accounting_date", amount="delta"
        ),
        to_struct(
            movement=lit("settled"), movement_date="payment_date", amount=-col("delta")
        ),
    )
    valid_entries = filter_valid_keys(ledger, "counterparty", "accounting_date")
    movements = valid_entries.select(
        "counterparty", "entry_id", inline(movement_structs)
    )
    statements = running_totals(
        filter_valid_keys(movements, "movement_date", "amount"),
        {"line_no": lit(1), "outstanding": "amount"},
        order=["movement_date", "entry_id", "movement"],
        by=["counterparty"],
    )
    return project(statements, front=["counterparty", "line_no"])


def largest_counterparties(ledger: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top payers and payees per fiscal year, with their ``share`` of the side total."""
    group_keys = ["fiscal_year", "side"]
    valid_entries = with_fiscal_year(
        filter_valid_keys(exclude_internal(ledger), "counterparty")
    )
    totals = freeze(
        add_pushdown_barrier(valid_entries.withColumn("side", side_of("delta")), "side")
        .dropna(subset=["side"])
        .groupBy(*group_keys, "counterparty")
        .agg(count("*").alias("entries"), total(F.abs("delta")).alias("total"))
    )
    # Spark applies the limit within each task first, so only top-N candidates reach the window.
    rank_window = Window.partitionBy(*group_keys).orderBy(desc("total"), "counterparty")
    ranked = totals.withColumn("position", row_number().over(rank_window))
    side_totals = totals.groupBy(*group_keys).agg(F.sum("total").alias("overall"))
    share = col("total").cast("double") / col("overall").cast("double")
    return (
        ranked.filter(col("position") <= top_n)
        .join(side_totals, group_keys)
        .select(
            *group_keys,
            "position",
            "counterparty",
            "entries",
            "total",
            share.alias("share")
        )
    )


def group_name_variants(cash_book: DataFrame) -> DataFrame:
    """Cluster counterparty name variants, using the most frequent as the canonical name.

    Two names are variants if their edit distance is at most one, ignoring case and spacing.
    Matching is transitive, so each cluster is a connected component.
    """
    names = freeze(
        filter_valid_keys(cash_book, "counterparty")
        .groupBy("counterparty")
        .agg(count("*").alias("entries"))
        .withColumn("plain", normalise_name("counterparty"))
        .withColumn("key", short_key("plain"))
    )
    clustered = with_component_id(
        names, "key", build_one_edit_edges(names, "plain"), "group", "counterparty"
    )
    canonical_names = clustered.groupBy("group").agg(
        min_by("counterparty", struct(-col("entries"), "counterparty")).alias(
            "group_name"
        ),
        count("*").alias("spellings"),
    )
    joined = salted_join(clustered, canonical_names, ["group"], left_id="counterparty")
    return joined.select("counterparty", "entries", "group_name", "spellings")
