"""Tests that models outperform simple baselines on holdout data without target leakage."""

import itertools
import math
import operator
import time
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import char, col, lit, repeat, upper, when

from daybook.accounts.ledger import aggregate_ledger
from daybook.learning import anomalies, categories, forecast, settlement
from daybook.plans import books, sql
from tests.support import (
    to_multiset,
    create_df,
    run_sql,
    get_sample_data_dir,
    write_tables,
)

HOLDOUT_START_DATE = date(2016, 7, 1)

KNOWN_PAIRS_SQL = """
    SELECT * FROM dated_entries JOIN typed_bank_statement USING (bank_id)
    QUALIFY count(*) OVER (PARTITION BY bank_id) = 1 AND txn_date >= DATE '2016-07-01'
"""


def ask(data_dir, query):
    return run_sql(data_dir, sql.prepend_dependencies(query)).fetchall()


@pytest.fixture(scope="module")
def data_dir():
    return get_sample_data_dir("sf0.01")


@pytest.fixture
def ledger(spark, data_dir):
    return books.annual_ledger(spark, data_dir)


def overwrite_holdout_values(ledger_df, column, value):
    is_holdout = col("accounting_date") >= HOLDOUT_START_DATE
    return ledger_df.withColumn(column, when(is_holdout, value).otherwise(col(column)))


def test_category_model_is_accurate_without_target_leakage(ledger):
    rows = categories.propose_categories(ledger, HOLDOUT_START_DATE).collect()
    labelled_rows = [row for row in rows if row.category is not None]
    assert sum(
        row.category == row.predicted_category for row in labelled_rows
    ) > 0.8 * len(labelled_rows)

    relabelled_df = overwrite_holdout_values(ledger, "category", "Grants")
    rerun_df = categories.propose_categories(relabelled_df, HOLDOUT_START_DATE).drop(
        "category"
    )
    assert to_multiset(rerun_df) == to_multiset(
        (row.entry_id, *row[2:]) for row in rows
    )


def test_category_model_supports_high_cardinality_labels(spark):
    letter = char(col("id") % 26 + ord("a"))
    word = repeat(letter, (col("id") % 3 + 1).cast("int"))
    entries_df = spark.range(78 * 5).select(
        col("id").alias("entry_id"),
        upper(word).alias("category"),
        word.alias("description"),
        *[lit("same").alias(name) for name in ("counterparty", "pay_method")],
        lit(1).alias("delta"),
    )
    rows = categories.classify(
        entries_df, categories.fit_category_model(entries_df)
    ).collect()
    assert len(rows) == 78 * 5 and all(
        row.predicted_category == row.category for row in rows
    )
    odds = 1 + 5 * 78 / categories.SMOOTHING
    assert all(
        row.confidence == pytest.approx(odds / (odds + 77), rel=1e-4) for row in rows
    )


def test_settlement_model_beats_median_baseline_without_target_leakage(
    ledger, data_dir
):
    [(median,)] = ask(
        data_dir,
        """SELECT median(payment_date - accounting_date) FROM dated_entries
           WHERE fiscal_year < 2016 AND payment_date - accounting_date BETWEEN 0 AND 365""",
    )
    rows = settlement.predict_settlement(ledger, HOLDOUT_START_DATE).collect()
    paid_rows = [row for row in rows if row.actual_days in range(366)]
    error = sum(abs(row.predicted_days - row.actual_days) for row in paid_rows)
    assert error <= 0.8 * sum(abs(median - row.actual_days) for row in paid_rows)

    unpaid_df = overwrite_holdout_values(ledger, "payment_date", None)
    rerun_df = settlement.predict_settlement(unpaid_df, HOLDOUT_START_DATE).drop(
        "actual_days"
    )
    assert to_multiset(rerun_df) == to_multiset(
        (row.entry_id, row.predicted_days) for row in rows
    )


def test_forecast_beats_mean_baseline_without_target_leakage(spark, data_dir):
    ledger_df = aggregate_ledger(*books.read_ledger_inputs(spark, data_dir))
    baseline_sql = """SELECT side, category, sum(abs(delta)) / 36 FROM dated_entries
                WHERE fiscal_year BETWEEN 2013 AND 2015 GROUP BY ALL"""
    baseline = {row[:2]: row[2] for row in ask(data_dir, baseline_sql)}
    rows = forecast.forecast_flows(ledger_df, 2016).collect()
    error = sum(abs(row.forecast - float(row.actual)) for row in rows)
    assert error <= 0.75 * sum(
        abs(baseline[row[:2]] - float(row.actual)) for row in rows
    )

    inflated_df = overwrite_holdout_values(ledger_df, "delta", col("delta") * -3)
    rerun_df = forecast.forecast_flows(inflated_df, 2016).drop("actual")
    assert to_multiset(rerun_df) == to_multiset(
        (*row[:3], row.forecast) for row in rows
    )


@pytest.mark.parametrize("yearly, expected", [((1, 10, 19), 28), ((19, 10, 1), 0)])
def test_forecast_extrapolates_steep_growth_and_decline(spark, yearly, expected):
    rows = [
        ("Bar", date(year, 9, 1), 5 * n, n)
        for year, n in zip((2013, 2014, 2015), yearly)
    ]
    ledger_df = create_df(
        spark, "category string, accounting_date date, delta int, entries int", rows
    )
    forecasts = [
        row.forecast for row in forecast.forecast_flows(ledger_df, 2016).collect()
    ]
    assert sum(forecasts) == pytest.approx(5 * expected)


def write_equal_fee_tables(tmp_path, payers, days, format_name=str.upper):
    """Write a cash book and bank statement in which each synthetic payer pays £15 on each day."""
    cash_book, statement = [], []
    for row_id, (day, name) in enumerate(itertools.product(days, payers)):
        fields = {
            "entry_type": "income",
            "amount": "15",
            "processed": day,
            "counterparty": name,
        }
        cash_book.append({"entry_id": row_id, "bank_id": row_id, **fields})
        fields = {
            "credit": "15",
            "txn_date": day,
            "txn_description": f"TFR {format_name(name)} REF",
        }
        statement.append({"bank_order": row_id, "bank_id": row_id, **fields})
    return write_tables(tmp_path, {"cash_book": cash_book, "bank_statement": statement})


def test_injected_decimal_point_errors_get_high_anomaly_scores(ledger):
    should_corrupt = (col("entry_id") % 400 == 0) & (F.abs("delta") > 20)
    corrupted_df = ledger.withColumn(
        "delta", col("delta") * when(should_corrupt, 1000).otherwise(1)
    )
    corrupted_ids = {row.entry_id for row in ledger.filter(should_corrupt).collect()}
    ranked = sorted(
        anomalies.score_entries(corrupted_df).collect(), key=lambda row: -row.score
    )
    detected = [
        row for row in ranked[: len(ranked) // 10] if row.entry_id in corrupted_ids
    ]
    assert sum(row.reason == "amount" for row in detected) >= 0.75 * len(corrupted_ids)
