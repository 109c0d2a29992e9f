"""Tests that range-partitioned operators match a single pass over the sorted rows."""

import random

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from daybook.operators.ordering import number_rows, with_previous_values, running_totals
from daybook.operators.percentiles import day_count_percentiles, exact_percentiles
from tests.support import to_multiset, create_df

SCHEMA = "name string, day int, id bigint, value bigint"

pytestmark = pytest.mark.usefixtures("as_at_scale")


@pytest.fixture(scope="module")
def rows():
    """Return rows in expected order. Two groups span several partitions; most values are null."""
    rng = random.Random(5)
    unsorted_rows = [
        (
            rng.choice(["hot"] * 8 + [None] * 6 + list("abxyz")),
            rng.choice([None, 1, 1, 1, 2]),
            row_id,
            rng.choice([None] * 25 + [-3, 5]),
        )
        for row_id in range(400)
    ]
    return sorted(unsorted_rows, key=lambda row: (row[1] is None, row[1], row[2]))


def create_random_order_df(spark, rows):
    return create_df(spark, SCHEMA, random.Random(0).sample(rows, len(rows)))


def get_preceding_rows(rows, position, by):
    return [row for row in rows[:position] if not by or row[0] == rows[position][0]]


def test_number_rows_returns_sorted_output(spark, rows):
    numbered_df = number_rows(create_random_order_df(spark, rows), ["day", "id"])
    assert numbered_df.collect() == [
        (row_number, *row) for row_number, row in enumerate(rows, start=1)
    ]


def test_numbering_restarts_in_each_section(spark, rows):
    named_rows = [row for row in rows if row[0]]
    expected = [
        (row[0], 1 + len(get_preceding_rows(named_rows, position, ["name"])), *row[1:])
        for position, row in enumerate(named_rows)
    ]
    numbered_df = number_rows(
        create_random_order_df(spark, named_rows), ["day", "id"], section="name"
    )
    assert numbered_df.collect() == sorted(expected)


@pytest.mark.parametrize("by, split", [([], True), (["name"], True), (["name"], False)])
def test_running_totals(spark, rows, by, split):
    expected = []
    for position, row in enumerate(rows):
        window_rows = [*get_preceding_rows(rows, position, by), row]
        expected.append(
            (*row, len(window_rows), sum(value or 0 for *_, value in window_rows))
        )
    values = {"count": lit(1), "total": "value"}
    totals_df = running_totals(
        create_random_order_df(spark, rows), values, ["day", "id"], by, split
    )
    assert to_multiset(totals_df) == to_multiset(expected)


@pytest.mark.parametrize("by, split", [([], True), (["name"], True), (["name"], False)])
def test_previous_non_null_values_carry_across_partitions(spark, rows, by, split):
    expected = []
    for position, row in enumerate(rows):
        preceding_desc = get_preceding_rows(rows, position, by)[::-1]
        last_values = [
            next((r[i] for r in preceding_desc if r[i] is not None), None)
            for i in (2, 3)
        ]
        expected.append((*row, *last_values))
    values = {"last_id": "id", "last_value": "value"}
    actual_df = with_previous_values(
        create_random_order_df(spark, rows), values, ["day", "id"], by, split
    )
    assert to_multiset(actual_df) == to_multiset(expected)


def test_running_totals_spreads_large_group_across_partitions(spark):
    single_group_df = spark.range(80_000).withColumn("name", lit("hot"))
    totals_df = running_totals(single_group_df, {"total": "id"}, ["id"], ["name"])
    assert totals_df.filter("total != id * (id + 1) / 2").isEmpty()
    partition_sizes = [
        row["count"]
        for row in totals_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 80_000 / 4


@pytest.mark.parametrize("percentiles", [exact_percentiles, day_count_percentiles])
def test_percentiles_are_exact(spark, rows, percentiles):
    input_rows = [(name, row_id * row_id % 97) for name, _, row_id, _ in rows]
    percents = {"low": 1, "middle": 50, "high": 99}
    expected = []
    for name in {name for name, _ in input_rows}:
        values = sorted(value for key, value in input_rows if key == name)
        ranks = [-(-percent * len(values) // 100) for percent in percents.values()]
        expected.append((name, len(values), *[values[rank - 1] for rank in ranks]))
    actual_df = percentiles(
        create_df(spark, "name string, size int", input_rows),
        ["name"],
        "size",
        percents,
    )
    assert to_multiset(actual_df.drop("mean")) == to_multiset(expected)
