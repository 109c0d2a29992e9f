"""Data skew detection and partition sizing.

These estimates only affect how work is distributed across tasks. Results never depend on them.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    desc,
    greatest,
    grouping_id,
    least,
    lit,
    sqrt,
    try_divide,
)

from daybook.sources.workspace import freeze

SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 20
MAX_HOT_KEYS = 32

# The hot key threshold and the salt bucket size, as fractions of an average shuffle partition.
# Buckets are small because several will hash to the same task.
_HOT_KEY_PARTITION_RATIO = 0.5
_SALT_BUCKET_PARTITION_RATIO = 0.1

_SMALL_TABLE_BYTES = 1 << 20

_HOT_KEY_CACHE_SIZE = 256
_hot_key_cache: dict[tuple, list["HotKey"]] = {}


class HotKey(NamedTuple):
    """A hot key's values and the number of salt buckets to distribute its rows across."""

    values: tuple
    pieces: int


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], fresh: bool = False
) -> list[HotKey]:
    """Return the most frequent keys with too many rows for one task, estimated from a sample.

    Results are cached per table and keys. Set ``fresh`` to force recomputation.
    """
    counts = (
        df.select(*keys)
        .sample(fraction=SAMPLE_FRACTION, seed=0)
        .groupingSets([keys, []], *keys)
        .agg(count("*").alias("_rows"), grouping_id().alias("_is_total"))
    )
    top_counts = counts.orderBy(desc("_rows"), desc("_is_total")).limit(
        1 + MAX_HOT_KEYS
    )
    num_partitions = get_shuffle_partitions(df.sparkSession)
    cache_key = (
        top_counts.semanticHash(),
        top_counts.schema.json(),
        *_source_bytes(df),
        num_partitions,
    )
    if fresh or (hot_keys := _hot_key_cache.get(cache_key)) is None:
        if len(_hot_key_cache) >= _HOT_KEY_CACHE_SIZE:
            _hot_key_cache.clear()
        hot_keys = _hot_key_cache[cache_key] = _select_hot_keys(
            top_counts.collect(), len(keys), num_partitions
        )
    return hot_keys


def _select_hot_keys(
    top_counts: list[Row], width: int, num_partitions: int
) -> list[HotKey]:
    if not top_counts:
        return []
    total_row, *key_rows = top_counts
    avg_partition_rows = total_row["_rows"] / num_partitions
    return [
        HotKey(
            row[:width],
            math.ceil(
                row["_rows"] / (_SALT_BUCKET_PARTITION_RATIO * avg_partition_rows)
            ),
        )
        for row in key_rows
        if row["_rows"]
        > max(_HOT_KEY_PARTITION_RATIO * avg_partition_rows, MIN_SAMPLED_ROWS)
    ]


def count_rows_by_key(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count ``left_rows`` and ``right_rows`` for every key in either table, including null keys."""
    combined = left.select(*keys, lit(True)).union(right.select(*keys, lit(False)))
    is_left = col("_is_left")
    return (
        combined.toDF(*keys, "_is_left")
        .groupBy(*keys)
        .agg(
            count_if(is_left).alias("left_rows"), count_if(~is_left).alias("right_rows")
        )
    )


def compute_salt_grids(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys from ``count_rows_by_key`` whose join input and output would overload a task.

    Each gets a grid of ``_left_pieces`` by ``_right_pieces`` salt buckets, proportional to its row
    counts to limit replication. There are at most two such keys per shuffle partition.
    """
    left_rows = col("left_rows").cast("double")
    right_rows = col("right_rows")
    cost = left_rows + right_rows + left_rows * right_rows
    avg_partition_cost = counts.select(
        F.sum(cost) / get_shuffle_partitions(counts.sparkSession)
    ).scalar()
    hot_keys = counts.withColumn(
        "_pieces", try_divide(cost, _SALT_BUCKET_PARTITION_RATIO * avg_partition_cost)
    ).filter(
        (col("_pieces") > _HOT_KEY_PARTITION_RATIO / _SALT_BUCKET_PARTITION_RATIO)
        & (cost > MIN_SAMPLED_ROWS / SAMPLE_FRACTION)
    )

    def clamp_buckets(buckets: Column, rows: Column) -> Column:
        return greatest(least(ceil(buckets), rows, ceil("_pieces")), lit(1)).cast("int")

    right_buckets = clamp_buckets(
        sqrt(col("_pieces") * right_rows / greatest(left_rows, lit(1))), right_rows
    )
    left_buckets = clamp_buckets(col("_pieces") / right_buckets, left_rows)
    return freeze(
        hot_keys.select(
            *keys,
            left_buckets.alias("_left_pieces"),
            right_buckets.alias("_right_pieces"),
        )
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def target_partition_count(df: DataFrame) -> int:
    """Return the partition count to request when Spark must not coalesce small partitions."""
    spark = df.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    cores = spark.sparkContext.defaultParallelism
    return min(num_partitions, cores) if has_small_sources(df) else num_partitions


def ensure_parallelism(df: DataFrame, *row_id: str) -> DataFrame:
    """Repartition a newly read table by id if its file layout would leave most cores idle.

    A Parquet row group is read by a single task, and parsing its values costs far more than
    shuffling them. Tables that already have enough partitions are returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    plan = df._jdf.queryExecution().analyzed()
    is_candidate = (
        _estimated_bytes(plan) > _SMALL_TABLE_BYTES
        and "Repartition" not in plan.nodeName()
    )
    if is_candidate and df.rdd.getNumPartitions() < cores / 2:
        return df.repartition(cores, *row_id)
    return df


def will_be_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within Spark's broadcast threshold."""
    return _estimated_bytes(
        df._jdf.queryExecution().optimizedPlan()
    ) <= _broadcast_limit(df)


def has_small_sources(df: DataFrame) -> bool:
    """Return whether every source table in the plan is within the broadcast threshold."""
    return max(_source_bytes(df)) <= _broadcast_limit(df)


def _source_bytes(df: DataFrame) -> list[int]:
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return [_estimated_bytes(sources.apply(i)) for i in range(sources.size())]


def _broadcast_limit(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _estimated_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))
