"""Comparisons across fiscal years and months."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    datediff,
    element_at,
    grouping_id,
    isnotnull,
    lag,
    lit,
    month,
    when,
)

from daybook.accounts.ledger import exclude_internal
from daybook.functions.dates import MONTH_NAMES, fiscal_year
from daybook.functions.missing import or_zero
from daybook.functions.money import TOTAL, total, total_in, total_out, total_where
from daybook.operators.calendars import per_period
from daybook.operators.percentiles import day_count_percentiles
from daybook.operators.selection import project, filter_valid_keys
from daybook.operators.totals import union_tables
from daybook.period import FISCAL_YEAR_FIRST_MONTH, Period


def with_fiscal_year(ledger: DataFrame) -> DataFrame:
    """Derive ``fiscal_year`` from the accounting date, dropping entries where that date is null."""
    dated = filter_valid_keys(ledger, "accounting_date")
    return dated.withColumn("fiscal_year", fiscal_year("accounting_date"))


def category_accounts(ledger_totals: DataFrame) -> DataFrame:
    """Roll up totals by year and category, by year, and overall, with the prior year's net.

    ``level`` identifies the rollup level, since a category may itself be null.
    """
    level = element_at(lit(["category", "year", "all"]), bit_count(grouping_id()) + 1)
    # An all-null row guarantees a grand total even when the input is empty.
    padding = ledger_totals.sparkSession.range(1, numPartitions=1)
    rolled_up = (
        union_tables([with_fiscal_year(exclude_internal(ledger_totals)), padding])
        .rollup("fiscal_year", "category")
        .agg(
            level.alias("level"),
            or_zero(F.sum("entries")).alias("entries"),
            *_results(),
        )
        .filter(isnotnull("fiscal_year") | (col("level") == "all"))
    )
    year_window = Window.partitionBy("level", "category").orderBy("fiscal_year")
    is_consecutive = lag("fiscal_year").over(year_window) == col("fiscal_year") - 1
    prior_net = when(is_consecutive, lag("net").over(year_window))
    return project(rolled_up.withColumn("prior_net", prior_net), front=["level"])


def month_crosstab(ledger_totals: DataFrame) -> DataFrame:
    """Pivot net totals by year and category into one column per month, in fiscal order."""
    months = list(enumerate(MONTH_NAMES, start=1))
    start_index = FISCAL_YEAR_FIRST_MONTH - 1
    monthly_aggs = [
        total_where(month("accounting_date") == number, "delta").alias(
            f"net_{name[:3]}"
        )
        for number, name in months[start_index:] + months[:start_index]
    ]
    grouped = with_fiscal_year(exclude_internal(ledger_totals)).groupBy(
        "fiscal_year", "category"
    )
    return grouped.agg(*monthly_aggs, total("delta").alias("net_year"))


def cash_flow(ledger_totals: DataFrame, period: Period) -> DataFrame:
    """Compute monthly income, expenditure and net by accounting date, keyed by month ``start``."""
    return per_period(
        exclude_internal(ledger_totals), period, "accounting_date", _results()
    )


def settlement_lags(ledger: DataFrame) -> DataFrame:
    """Compute mean and exact percentiles of accounting-to-payment days by year and method."""
    paid = with_fiscal_year(filter_valid_keys(ledger, "payment_date"))
    lags = paid.withColumn("days", datediff("payment_date", "accounting_date"))
    group_cols = ["fiscal_year", "pay_method"]
    percentiles = {"p50_days": 50, "p90_days": 90, "p99_days": 99}
    summary = day_count_percentiles(lags, group_cols, "days", percentiles)
    return summary.select(
        *group_cols, "entries", col("mean").alias("mean_days"), *percentiles
    )


def restatements(ledger_totals: DataFrame) -> DataFrame:
    """Return the years and categories whose income or expenditure differs between two cash books.

    The input contains rows from both versions, flagged ``in_before`` and ``in_after``, so that
    the many shared rows are read only once.
    """
    agg_exprs = [
        agg_func(when(col(f"in_{version}"), col("delta"))).alias(f"{side}_{version}")
        for side, agg_func in [("income", total_in), ("expenditure", total_out)]
        for version in ("before", "after")
    ]

    def diff(side: str) -> Column:
        return col(f"{side}_after") - col(f"{side}_before")

    return (
        with_fiscal_year(exclude_internal(ledger_totals))
        .groupBy("fiscal_year", "category")
        .agg(*agg_exprs)
        .filter((diff("income") != 0) | (diff("expenditure") != 0))
        .withColumn("net_change", (diff("income") - diff("expenditure")).cast(TOTAL))
    )


def _results() -> list[Column]:
    return [
        total_in("delta").alias("income"),
        total_out("delta").alias("expenditure"),
        total("delta").alias("net"),
    ]
