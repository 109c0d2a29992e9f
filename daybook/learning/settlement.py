"""Prediction of each entry's settlement delay in days.

The baseline is the median delay for the entry's payment method, since the median minimises
absolute error. It is then scaled by a counterparty effect estimated from historical delays.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    max_by,
    struct,
)

from daybook.functions.missing import or_zero
from daybook.functions.text import normalise_name
from daybook.operators.joins import salted_join
from daybook.operators.percentiles import day_count_percentiles
from daybook.operators.selection import filter_to_period
from daybook.sources.workspace import freeze

MAX_DELAY_DAYS = 365

# Pseudocount that shrinks the effect towards zero for counterparties with few entries.
PRIOR_STRENGTH = 10


def predict_settlement(ledger: DataFrame, cutoff_date: date) -> DataFrame:
    """Train on entries accounted before ``cutoff_date`` and predict for those on or after it."""
    entries = freeze(
        ledger.select(
            "entry_id",
            "accounting_date",
            coalesce(normalise_name("pay_method"), lit("")).alias("method"),
            normalise_name("counterparty").alias("name"),
            datediff("payment_date", "accounting_date").alias("actual_days"),
        )
    )
    history = filter_to_period(entries, "accounting_date", end=cutoff_date)
    train_df = history.filter(col("actual_days").between(0, MAX_DELAY_DAYS))
    method_stats = freeze(_method_delay_stats(train_df))
    fallback_median = method_stats.select(
        max_by("median", struct("entries", "method"))
    ).scalar()

    inference_df = filter_to_period(entries, "accounting_date", start=cutoff_date)
    enriched = salted_join(inference_df, method_stats, ["method"], left_id="entry_id")
    effects = _counterparty_effects(train_df, method_stats)
    enriched = salted_join(
        enriched, effects, ["name"], left_id="entry_id", left_keys_like=inference_df
    )
    days = expm1(
        log1p(or_zero(coalesce("median", fallback_median))) + or_zero("slowness")
    )
    predicted = least(greatest(F.round(days, 2), lit(0.0)), lit(float(MAX_DELAY_DAYS)))
    return enriched.select("entry_id", "actual_days", predicted.alias("predicted_days"))


def _method_delay_stats(train_df: DataFrame) -> DataFrame:
    """Return each method's ``median`` delay and mean log delay (the counterparty baseline)."""
    medians = day_count_percentiles(train_df, ["method"], "actual_days", {"median": 50})
    log_means = train_df.groupBy("method").agg(
        avg(log1p("actual_days")).alias("typical")
    )
    return medians.join(log_means, "method")


def _counterparty_effects(train_df: DataFrame, method_stats: DataFrame) -> DataFrame:
    """Return ``slowness`` per counterparty: the smoothed log ratio of delay to method baseline."""
    residual = log1p("actual_days") - col("typical")
    return (
        salted_join(train_df, method_stats, ["method"], "inner", left_id="entry_id")
        .groupBy("name")
        .agg((F.sum(residual) / (count("*") + PRIOR_STRENGTH)).alias("slowness"))
    )
