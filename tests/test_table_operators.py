"""Tests for selection, aggregation and key operators and fiscal periods, focusing on null handling."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import spark_partition_id

from daybook.operators import keys, selection, totals
from daybook.period import Period
from tests.support import to_multiset, create_df


@pytest.fixture
def amounts(spark):
    rows = [
        ("a", "in", 5),
        ("a", "out", -5),
        ("b", "in", 2),
        ("b", "in", None),
        (None, "memo", 0),
    ]
    return create_df(spark, "key string, kind string, amount bigint", rows)


def test_column_ranges_and_projections(amounts):
    assert selection.select_column_range(amounts, "kind", "amount").columns == [
        "kind",
        "amount",
    ]
    assert selection.select_column_range(
        amounts, "amount", "amount", ["key"]
    ).columns == ["key", "amount"]
    with pytest.raises(ValueError):
        selection.select_column_range(amounts, "amount", "key")
    projected_df = selection.project(
        amounts, rename={"amount": "sum"}, drop=["kind"], front=["sum"]
    )
    assert projected_df.columns == ["sum", "key"]


def test_exclusion_and_equal_or_null_filters_keep_nulls(amounts):
    assert selection.filter_values(amounts, "key", ["a"]).count() == 2
    assert selection.filter_values(amounts, "key", ["a"], exclude=True).count() == 3
    assert selection.filter_values(amounts, "key", [], exclude=True).count() == 5
    assert selection.filter_equal_or_null(amounts, "key", "a").count() == 3


def test_filter_by_sign_drops_zero_and_null_amounts(amounts):
    positive_df = selection.filter_by_sign(amounts, "amount", True)
    assert to_multiset(positive_df) == to_multiset([("a", "in", 5), ("b", "in", 2)])
    assert to_multiset(
        selection.filter_by_sign(amounts, "amount", False)
    ) == to_multiset([("a", "out", 5)])


def test_filter_valid_keys_drops_null_and_non_finite_keys(spark):
    values = [1.0, None, float("nan"), float("inf"), float("-inf")]
    assert selection.filter_valid_keys(
        create_df(spark, "key double", zip(values)), "key"
    ).collect() == [(1.0,)]


def test_differences_within_tolerance_are_ignored(spark):
    pairs_df = create_df(
        spark, "a int, b int", [(1, 1), (1, 2), (1, 3), (1, None), (None, None)]
    )
    assert to_multiset(
        selection.differs(pairs_df, "a", "b", Decimal(1))
    ) == to_multiset([(1, 3), (1, None)])


def test_null_and_zero_handling_in_grouped_net_and_pivot_totals(amounts):
    totals_df = totals.total_by(amounts, ["key"], "amount")
    assert dict(totals_df.collect()) == {"a": 0, "b": None, None: 0}
    net_df = totals.net_by_key(amounts, "key", ["amount"])
    assert dict(net_df.collect()) == {"a": None, "b": 2, None: None}
    pivoted_df = totals.pivot_totals(amounts, ["key"], "kind", "amount", ["in", "out"])
    assert to_multiset(pivoted_df) == to_multiset(
        [("a", 5, -5), ("b", 0, 0), (None, 0, 0)]
    )


def test_pivot_rows_infers_columns_without_aggregating(amounts):
    wide_df = totals.pivot_rows(amounts.filter("key IS NOT NULL"), "kind", "amount")
    assert wide_df.columns == ["key", "in", "out"]
    assert to_multiset(wide_df) == to_multiset(
        [("a", 5, None), ("a", None, -5), ("b", 2, None), ("b", None, None)]
    )


def test_rows_are_repeated_by_count_column(spark):
    counts = [("none", 0), ("one", 1), ("many", 250_001)]
    repeated_df = keys.repeat_rows(
        create_df(spark, "name string, copies bigint", counts), "copies"
    )
    assert dict(repeated_df.groupBy("name").count().collect()) == dict(counts[1:])
    if spark.sparkContext.defaultParallelism > 1:
        assert repeated_df.select(spark_partition_id()).distinct().count() > 1


def test_history_cutoff_is_strictly_before_period_start():
    assert Period.fiscal_year(2015).history_cutoff == date(2015, 1, 1)
    assert Period(date(2016, 1, 1), date(2017, 1, 1)).history_cutoff == date(2015, 1, 1)


def test_empty_period_is_rejected():
    with pytest.raises(ValueError):
        Period(date(2016, 1, 1), date(2016, 1, 1))
