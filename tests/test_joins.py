"""Tests that salted and as-of joins match a nested-loop join and spread hot keys across tasks."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, lit, spark_partition_id, when
from daybook.accounts.two_date import join_bank_lines
from daybook.operators import skew
from daybook.operators.joins import asof_join, salted_join
from daybook.operators.skew import find_hot_keys
from tests.support import to_multiset, get_executed_plan, create_df, plans_run, settings


def generate_keyed_rows(seed, keys):
    rng = random.Random(seed)
    return [
        (row_id, rng.choice([*keys, *range(seed, seed + 6)])) for row_id in range(60)
    ]


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_handles_hot_keys_on_either_or_both_sides(
    spark, as_at_scale, how, nulls_match
):
    left_rows = [(99, 300), *generate_keyed_rows(1, [100, 200, 400, None] * 3)]
    right_rows = [(99, 100), *generate_keyed_rows(4, [200, 300, 500, None] * 3)]
    expected = []
    for left_id, key in left_rows:
        matching_ids = [
            i
            for i, right_key in right_rows
            if right_key == key and (nulls_match or key is not None)
        ]
        expected += [
            (left_id, key, i) for i in matching_ids or [None] * (how == "left")
        ]

    joined_df = salted_join(
        create_df(spark, "l bigint, key bigint", left_rows),
        create_df(spark, "r bigint, key bigint", right_rows),
        ["key"],
        how,
        left_id="l",
        right_id="r",
        nulls_match=nulls_match,
    )
    assert to_multiset(joined_df) == to_multiset(expected)
    assert "_left_salt" in get_executed_plan(
        joined_df
    ) and "_right_salt" in get_executed_plan(joined_df)


@pytest.mark.parametrize("how", ["semi", "anti"])
def test_salted_semi_and_anti_joins(spark, as_at_scale, how):
    left_rows = generate_keyed_rows(1, [100, 200, None] * 4)
    right_df = create_df(spark, "key bigint", [(100,), (2,), (None,)])
    left_df = create_df(spark, "l bigint, key bigint", left_rows)
    filtered_df = salted_join(left_df, right_df, ["key"], how, left_id="l")
    assert to_multiset(filtered_df) == to_multiset(
        row for row in left_rows if (row[1] in (100, 2)) == (how == "semi")
    )


def test_salted_join_spreads_hot_key_across_partitions(spark):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id"))
    facts_df = spark.range(300_000).withColumn("key", key)
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "50",
    }
    with settings(spark, shuffle_join_conf):
        assert [hot_key.values for hot_key in find_hot_keys(facts_df, ["key"])] == [
            (-1,)
        ]
        joined_df = salted_join(
            facts_df, facts_df.groupBy("key").count(), ["key"], "inner", left_id="id"
        )
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 300_000
    assert max(partition_sizes) < 3 * 300_000 / 50


@pytest.mark.parametrize("join", [join_bank_lines])
def test_join_spreads_rare_high_fanout_key_across_partitions(spark, join):
    def create_skewed_df(id_col, date_col, amount_col, hot_row_count):
        bank_id = when(col("id") < hot_row_count, -1).otherwise(col("id"))
        near_new_year = date_add(lit(date(2016, 1, 1)), F.hash("id") % 3)
        columns = {id_col: col("id"), "bank_id": bank_id, date_col: near_new_year}
        return (
            spark.range(1_000_000)
            .withColumns({**columns, amount_col: lit(1)})
            .drop("id")
        )

    entries_df = create_skewed_df("entry_id", "processed", "delta", 5000)
    bank_df = create_skewed_df("bank_order", "txn_date", "account_gain", 2000)
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
    }
    with settings(spark, shuffle_join_conf):
        partition_sizes_df = (
            join(entries_df, bank_df).groupBy(spark_partition_id()).count()
        )
        partition_sizes = [row["count"] for row in partition_sizes_df.collect()]
    assert sum(partition_sizes) == 5000 * 2000 + 995_000
    assert max(partition_sizes) < 3 * sum(partition_sizes) / 32


def test_null_keys_do_not_match_with_precomputed_counts(spark, as_at_scale):
    rows = [(row_id, None) for row_id in range(30)] + [(30, 1)]
    left_df, right_df = (
        create_df(spark, f"{name} bigint, key bigint", rows) for name in "lr"
    )
    counts = skew.count_rows_by_key(left_df, right_df, ["key"])
    joined_df = salted_join(
        left_df, right_df, ["key"], left_id="l", right_id="r", counts=counts
    )
    assert to_multiset(joined_df) == to_multiset(
        (row_id, key, key and row_id) for row_id, key in rows
    )


def test_hot_key_detection_is_cached(spark):
    facts_df = spark.range(123_456).withColumn("key", col("id") % 2)
    with plans_run(spark) as plans:
        assert (
            find_hot_keys(facts_df, ["key"]) == find_hot_keys(facts_df, ["key"]) != []
        )
    assert len(plans) == 1


def test_aqe_skew_join_handles_unsalted_hot_keys(spark, as_at_scale, monkeypatch):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 1)
    key = when(col("id") % 2 == 0, -1).when(col("id") % 10 < 9, -2).otherwise(col("id"))
    facts_df = spark.range(100_000, numPartitions=8).withColumn("key", key)
    low_skew_threshold_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, low_skew_threshold_conf):
        joined_df = salted_join(
            facts_df, facts_df.groupBy("key").count(), ["key"], left_id="id"
        )
        assert "skew=true" in get_executed_plan(joined_df)


def test_uniformly_distributed_keys_are_not_hot(spark):
    assert find_hot_keys(spark.range(300_000), ["id"]) == []
    assert find_hot_keys(spark.range(0), ["id"]) == []


def test_salted_join_rejects_unsupported_join_types(spark):
    df = spark.range(1)
    with pytest.raises(ValueError):
        salted_join(df, df, ["id"], "full")
    with pytest.raises(ValueError):
        salted_join(df, df, ["id"], "anti", right_id="id")


def test_asof_join_matches_latest_row_on_or_before_date(spark, as_at_scale):
    rng = random.Random(3)
    groups = ["hot"] * 4 + ["a", "b", "c", None]
    days = [None, *[date(216, 1, 1) + timedelta(offset) for offset in range(15)]]
    facts = [(row_id, rng.choice(groups), rng.choice(days)) for row_id in range(150)]
    versions = {(rng.choice(groups), rng.choice(days)) for _ in range(20)}

    def get_latest_effective_date(group, day):
        effective_dates = [
            since for key, since in versions if group and day and since and key == group
        ]
        return max((since for since in effective_dates if since <= day), default=None)

    joined_df = asof_join(
        create_df(spark, "id bigint, member string, day date", facts),
        create_df(spark, "member string, since date", versions),
        "day",
        "since",
        by=["member"],
        fact_id="id",
    )
    assert to_multiset(joined_df) == to_multiset(
        (*fact, get_latest_effective_date(*fact[1:])) for fact in facts
    )
