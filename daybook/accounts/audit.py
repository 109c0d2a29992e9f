"""Identify entries for audit review."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    call_function,
    col,
    count,
    datediff,
    lit,
    lower,
    row_number,
    trim,
    when,
)

from daybook.accounts.ledger import prepare_ledger
from daybook.functions.dates import month_start
from daybook.functions.money import side_of
from daybook.functions.text import short_key
from daybook.operators.cleaning import add_pushdown_barrier
from daybook.operators.joins import asof_join, salted_join
from daybook.operators.ordering import with_previous_values, running_totals
from daybook.operators.percentiles import exact_percentiles
from daybook.operators.selection import (
    filter_to_period,
    filter_by_sign,
    filter_valid_keys,
)
from daybook.operators.skew import find_hot_keys
from daybook.period import Period
from daybook.sources.workspace import freeze


def filter_nonzero_entries(entries: DataFrame) -> DataFrame:
    """Return the entries whose delta is neither zero nor null."""
    return add_pushdown_barrier(entries, "delta").filter(col("delta") != 0)


def with_side_and_amount(entries: DataFrame) -> DataFrame:
    """Return the nonzero entries with their ``side`` and absolute ``amount``."""
    return filter_nonzero_entries(entries).select(
        "entry_id",
        side_of("delta").alias("side"),
        "category",
        F.abs("delta").alias("amount"),
    )


def find_probable_duplicates(
    cash_book: DataFrame, bank: DataFrame, within_days: int = 7
) -> DataFrame:
    """Find entries dated shortly after another with the same delta, counterparty and description.

    Matching ignores case and leading or trailing spaces. Each entry is compared only with the
    previous one, so n copies produce n - 1 rows.
    """
    match_keys = ["delta", "counterparty", "description"]
    normalised = filter_valid_keys(cash_book, "counterparty").withColumns(
        {name: short_key(lower(trim(name))) for name in ("counterparty", "description")}
    )
    candidates = filter_nonzero_entries(
        filter_valid_keys(prepare_ledger(normalised, bank), "accounting_date")
    )
    candidates = freeze(candidates.select("entry_id", "accounting_date", *match_keys))
    with_previous = with_previous_values(
        candidates,
        {"previous_entry_id": "entry_id", "previous_date": "accounting_date"},
        order=["accounting_date", "entry_id"],
        by=match_keys,
        split_groups=bool(find_hot_keys(candidates, match_keys)),
    )
    days_apart = datediff("accounting_date", "previous_date")
    return with_previous.filter(days_apart <= within_days).select(
        "entry_id",
        "previous_entry_id",
        "accounting_date",
        "delta",
        days_apart.alias("days_apart"),
    )


def match_refunds(
    cash_book: DataFrame, bank: DataFrame, within_days: int = 90
) -> DataFrame:
    """Match each negative amount to the latest entry within ``within_days`` that it reverses.

    The original entry must have the exact opposite amount and the same counterparty and type.
    """
    join_keys = ["counterparty", "entry_type", "amount"]
    ledger = prepare_ledger(cash_book, bank, keep=["entry_type", "amount"])
    entries = add_pushdown_barrier(ledger, "amount").select(
        "entry_id", "accounting_date", *join_keys
    )
    refunds = freeze(filter_by_sign(entries, "amount", positive=False))
    originals = (
        filter_by_sign(entries, "amount", positive=True)
        .groupBy(*join_keys, col("accounting_date").alias("origin_date"))
        .agg(F.max("entry_id").alias("origin"))
    )
    joined = asof_join(
        refunds,
        originals,
        "accounting_date",
        "origin_date",
        by=join_keys,
        fact_id="entry_id",
    )
    days_after = datediff("accounting_date", "origin_date")
    return joined.select(
        "entry_id",
        (-col("amount")).alias("amount"),
        when(days_after <= within_days, col("origin")).alias("origin_entry_id"),
        when(days_after <= within_days, days_after).alias("days_after"),
    )


def find_recurring_payments(ledger: DataFrame, min_months: int = 4) -> DataFrame:
    """Find runs of consecutive months with entries for the same counterparty and amount."""
    payment_keys = ["counterparty", "delta"]
    monthly_counts = (
        filter_nonzero_entries(
            filter_valid_keys(ledger, "counterparty", "accounting_date")
        )
        .groupBy(*payment_keys, month_start("accounting_date").alias("month"))
        .agg(count("*").alias("entries"))
    )
    # Gaps and islands: the month minus its rank is constant across consecutive months.
    rank = row_number().over(Window.partitionBy(*payment_keys).orderBy("month"))
    return (
        monthly_counts.withColumn("run", add_months("month", -rank))
        .groupBy(*payment_keys, "run")
        .agg(
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            count("*").cast("int").alias("months"),
            F.sum("entries").alias("entries"),
        )
        .filter(col("months") >= min_months)
        .drop("run")
    )


def find_outliers(entries: DataFrame, iqr_multiplier: int = 3) -> DataFrame:
    """Find entries more than ``iqr_multiplier`` interquartile ranges above their group's Q3.

    Entries are grouped by side (income or expenditure) and category. The quartiles are exact.
    """
    group_keys = ["side", "category"]
    amounts = with_side_and_amount(entries)
    quartiles = freeze(
        exact_percentiles(amounts, group_keys, "amount", {"q1": 25, "q3": 75})
    )
    joined = salted_join(
        amounts, quartiles, group_keys, "inner", left_id="entry_id", nulls_match=True
    )
    upper_fence = col("q3") + iqr_multiplier * (col("q3") - col("q1"))
    return joined.filter(col("amount") > upper_fence).drop("entries")


def monetary_unit_sample(
    ledger: DataFrame,
    period: Period,
    interval: Decimal = Decimal(1000),
    first_point: Decimal = Decimal(500),
) -> DataFrame:
    """Sample the period's entries in proportion to their value.

    Absolute values are accumulated in date order, with a sampling point every ``interval`` starting
    at ``first_point``. ``hits`` counts the points that fall within an entry, so any entry worth at
    least one interval is always selected.
    """
    if not 0 < first_point <= interval:
        raise ValueError("The first sampling point must lie within the first interval")

    def count_points_up_to(position: Column) -> Column:
        return call_function("div", position + (interval - first_point), lit(interval))

    population = filter_nonzero_entries(
        filter_to_period(ledger, "accounting_date", period.start, period.end)
    )
    with_totals = running_totals(
        population.select("entry_id", "accounting_date", "delta"),
        {"cumulative": F.abs("delta")},
        order=["accounting_date", "entry_id"],
    )
    end = col("cumulative")
    hits = count_points_up_to(end) - count_points_up_to(end - F.abs("delta"))
    return with_totals.withColumn("hits", hits).filter(col("hits") > 0)
