"""Tests that sketches stay within their error bounds on inputs too large to represent exactly."""

from bisect import bisect_left, bisect_right
from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, floor, length, lit, sqrt, when

from daybook.accounts import estimates
from daybook.plans import analysis, sql
from tests.support import run_sql, get_sample_data_dir


def test_approx_distinct_counterparties_per_year_and_overall(
    spark, tmp_path, awkward_dir, empty_dir
):
    exact_query = sql.prepend_dependencies("""
        SELECT category, fiscal_year, count(*), count(DISTINCT counterparty) FROM dated_entries
        WHERE counterparty IS NOT NULL AND fiscal_year IS NOT NULL
        GROUP BY GROUPING SETS ((category, fiscal_year), (category))
    """)
    for data_dir in (empty_dir, awkward_dir, get_sample_data_dir("sf0.1")):
        exact_counts = {
            row[:3]: row[3] for row in run_sql(data_dir, exact_query).fetchall()
        }
        rows = analysis.approx_distinct_counterparties(
            spark, data_dir, tmp_path
        ).collect()
        assert Counter(row[:3] for row in rows) == Counter(exact_counts.keys())
        assert all(
            abs(row[3] - exact_counts[row[:3]]) <= max(2, 0.05 * exact_counts[row[:3]])
            for row in rows
        )
    sketches_df = spark.read.parquet(str(tmp_path / "counterparty_sketches.parquet"))
    assert sketches_df.agg(F.max(length("names"))).first()[0] < 20_000


def test_approx_quantiles_are_input_values_within_rank_tolerance(
    spark, awkward_dir, empty_dir
):
    exact_query = sql.prepend_dependencies("""
        SELECT side, category, list_sort(list(abs(delta))) FROM dated_entries
        WHERE side IS NOT NULL GROUP BY ALL
    """)
    for data_dir in (empty_dir, awkward_dir, get_sample_data_dir("sf0.1")):
        amounts_by_group = {
            row[:2]: row[2] for row in run_sql(data_dir, exact_query).fetchall()
        }
        rows = analysis.approx_amount_quantiles(spark, data_dir).collect()
        assert {row[:2]: row.entries for row in rows} == {
            key: len(v) for key, v in amounts_by_group.items()
        }
        for row in rows:
            amounts = amounts_by_group[row[:2]]
            tolerance = 0.001 * row.entries + 1
            for quantile, value in zip([0.5, 0.9, 0.99], row[3:]):
                min_rank = bisect_left(amounts, value) + 1
                max_rank = bisect_right(amounts, value)
                assert (
                    min_rank <= max_rank
                    and min_rank - tolerance
                    <= quantile * row.entries
                    <= max_rank + tolerance
                )


def test_approx_quantiles_handle_large_input_exceeding_float_precision(spark):
    base_amount, row_count = 9 * 10**15, 1_000_000
    delta = (col("id").cast("decimal(18,0)") / 100 + base_amount).cast("decimal(18,2)")
    entries_df = spark.range(row_count).select(
        col("id").alias("entry_id"), lit("Bar").alias("category"), delta.alias("delta")
    )
    row = estimates.amount_quantiles(entries_df).first()
    for quantile, value in zip([0.5, 0.9, 0.99], row[3:]):
        assert (
            abs(int((value - base_amount) * 100) - quantile * row_count)
            <= 0.001 * row_count
        )


def test_finds_frequent_counterparties_in_long_tail_distribution(spark, empty_dir):
    assert analysis.approx_frequent_counterparties(spark, empty_dir).isEmpty()
    id_col = col("id")
    counterparty = (
        when(id_col % 3 == 0, "hot")
        .when(id_col % 3 == 1, floor(sqrt(id_col % 50_000)).cast("string"))
        .when(id_col % 30 != 2, concat(lit("rare "), id_col))
    )
    cash_book_df = spark.range(600_000).select(counterparty.alias("counterparty"))
    exact_counts = dict(
        cash_book_df.dropna()
        .groupBy("counterparty")
        .count()
        .filter("count > 1")
        .collect()
    )
    non_null_count = cash_book_df.dropna().count()

    rows = estimates.frequent_counterparties(cash_book_df).collect()
    heavy_hitters = {
        counterparty
        for counterparty, count in exact_counts.items()
        if count >= 0.002 * non_null_count
    }
    assert len(heavy_hitters) > 50 and heavy_hitters <= {
        row.counterparty for row in rows
    }
    for counterparty, estimate, total_entries in rows:
        assert (
            total_entries == non_null_count
            and exact_counts[counterparty] >= 0.001 * non_null_count
        )
        assert abs(estimate - exact_counts[counterparty]) <= 0.0005 * non_null_count
