"""Budget forecasting of next year's monthly income and expenditure per category.

Each forecast is the product of the category's monthly baseline, the society's overall growth and
a seasonal factor. Small categories are too noisy to estimate their own seasonality, so each
category's seasonal factors are shrunk towards the global ones.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    lit,
    months_between,
    pmod,
    regr_intercept,
    sequence,
    trunc,
    when,
)

from daybook.accounts.audit import filter_nonzero_entries
from daybook.accounts.listings import accounted_in
from daybook.functions.missing import or_zero
from daybook.functions.money import side_of, total, total_where
from daybook.operators.totals import union_tables
from daybook.period import Period
from daybook.sources.workspace import freeze

# Historical entry count at which category and global seasonality are weighted equally.
PRIOR_STRENGTH = 20_000

_SERIES_KEYS = ["side", "category"]


def forecast_flows(
    aggregated_ledger: DataFrame, fiscal_year: int, lookback_years: int = 3
) -> DataFrame:
    """Return monthly ``forecast`` and ``actual`` totals for each series in the lookback window.

    ``aggregated_ledger`` is the output of ``aggregate_ledger``.
    """
    period = Period.fiscal_years(fiscal_year - lookback_years, fiscal_year)
    first_month = lit(Period.fiscal_year(fiscal_year).start)
    month_offset = floor(months_between(trunc("accounting_date", "month"), first_month))
    # Months are indexed 0-11 within a fiscal year. The forecast year is 0; past years are negative.
    monthly = freeze(
        filter_nonzero_entries(accounted_in(aggregated_ledger, period))
        .groupBy(
            side_of("delta").alias("side"),
            "category",
            floor(month_offset / 12).alias("year"),
            pmod(month_offset, 12).cast("int").alias("month"),
        )
        .agg(total(F.abs("delta")).alias("total"), F.sum("entries").alias("entries"))
    )
    is_historical = col("year") < 0
    history = monthly.filter(is_historical)
    all_months = explode(sequence(lit(0), lit(11))).alias("month")
    month_spine = (
        history.select(*_SERIES_KEYS).distinct().select(*_SERIES_KEYS, all_months)
    )
    seasonal_totals = (
        union_tables([month_spine, monthly])
        .groupBy(*_SERIES_KEYS, "month")
        .agg(
            total_where(~is_historical, "total").alias("actual"),
            total_where(is_historical, "total").alias("past_total"),
            or_zero(F.sum(when(is_historical, col("entries")))).alias("past_entries"),
        )
    )

    # Estimate seasonality and growth from entry counts, which are robust to decimal point errors.
    series_window = Window.partitionBy(*_SERIES_KEYS)
    entry_count = F.sum("past_entries").over(series_window)
    seasonal_share = (
        col("past_entries") + PRIOR_STRENGTH * or_zero("common_share")
    ) / (entry_count + PRIOR_STRENGTH)
    annual_mean = (
        F.sum("past_total").over(series_window).cast("double") / lookback_years
    )
    global_shares = broadcast(
        _global_seasonality(history)
    )  # At most one row per month.
    return (
        seasonal_totals.join(global_shares, "month", "left")
        .withColumns({"entries": entry_count, "usual": annual_mean * seasonal_share})
        .filter(col("entries") > 0)
        .select(
            *_SERIES_KEYS,
            add_months(first_month, "month").alias("month_start"),
            "actual",
            F.round(col("usual") * _growth_factor(history).scalar(), 2).alias(
                "forecast"
            ),
        )
    )


def _global_seasonality(history: DataFrame) -> DataFrame:
    """Return each month's share of all historical entries."""
    monthly_counts = history.groupBy("month").agg(F.sum("entries").alias("entries"))
    share = col("entries") / F.sum("entries").over(Window.partitionBy())
    return monthly_counts.select("month", share.alias("common_share"))


def _growth_factor(history: DataFrame) -> DataFrame:
    """Return one row: next year's linearly extrapolated entry count divided by the yearly mean.

    Negative projections are clamped to zero.
    """
    yearly_counts = history.groupBy("year").agg(F.sum("entries").alias("entries"))
    ratio = coalesce(regr_intercept("entries", "year") / avg("entries"), lit(1.0))
    return yearly_counts.select(greatest(ratio, lit(0.0)))
