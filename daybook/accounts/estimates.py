"""Approximate aggregations using mergeable sketches whose size does not grow with the input."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    spark_partition_id,
    xxhash64,
)

from daybook.accounts.audit import with_side_and_amount
from daybook.accounts.trends import with_fiscal_year
from daybook.functions.money import from_pennies, to_pennies
from daybook.operators.selection import filter_valid_keys

# 2 ** 14 registers give a standard error of 0.8%.
_HLL_LOG_REGISTERS = 14

# The rank error of a KLL sketch is about 2.3 / k ** 0.97, here under 0.02%.
_KLL_K = 16_384

# A frequent-items sketch with m counters has an error of at most 3.5 / m of all rows. This many
# counters per name that could reach the minimum share keeps the error under a sixth of that share.
_COUNTERS_PER_NAME = 24

_FIRST_LEVEL_MERGES = 256


def counterparty_sketches(ledger: DataFrame) -> DataFrame:
    """Count entries and build a counterparty HyperLogLog sketch per category and fiscal year."""
    valid_entries = with_fiscal_year(filter_valid_keys(ledger, "counterparty"))
    # Hash the name first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("counterparty"), _HLL_LOG_REGISTERS)
    return valid_entries.groupBy("category", "fiscal_year").agg(
        count("*").alias("entries"), sketch.alias("names")
    )


def distinct_counterparties(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counterparties per category and year, and across all years (null year)."""
    group_keys = ["category", "fiscal_year"]
    return sketches.groupingSets([group_keys, ["category"]], *group_keys).agg(
        F.sum("entries").alias("entries"),
        hll_sketch_estimate(hll_union_agg("names")).alias("counterparties"),
    )


def amount_quantiles(
    entries: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of absolute amounts per side and category, without interpolation."""
    group_keys = ["side", "category"]
    partial_sketches = _group_by_salted_keys(
        with_side_and_amount(entries), group_keys
    ).agg(kll_sketch_agg_bigint(to_pennies("amount"), _KLL_K).alias("sketch"))
    merged = partial_sketches.groupBy(*group_keys).agg(
        kll_merge_agg_bigint("sketch", _KLL_K).alias("sketch")
    )
    quantiles = [
        from_pennies(kll_sketch_get_quantile_bigint("sketch", lit(p / 100))).alias(
            f"p{p}"
        )
        for p in percentiles
    ]
    return merged.select(
        *group_keys, kll_sketch_get_n_bigint("sketch").alias("entries"), *quantiles
    )


def frequent_counterparties(
    cash_book: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Estimate counts for names found on at least ``min_share`` of entries with a counterparty.

    There are no false negatives. Names with a share between ``min_share / 2`` and ``min_share`` may
    also be returned.
    """
    threshold = 0.75 * min_share
    top_k = lit(int(2 / min_share))
    max_items_tracked = lit(int(_COUNTERS_PER_NAME / min_share))
    partial_sketches = _group_by_salted_keys(
        filter_valid_keys(cash_book, "counterparty"), []
    ).agg(
        call_function(
            "approx_top_k_accumulate", "counterparty", max_items_tracked
        ).alias("sketch"),
        count("*").alias("entries"),
    )
    # Group by a constant so that empty input yields no rows instead of an invalid sketch.
    merged = partial_sketches.groupBy(lit("all")).agg(
        call_function("approx_top_k_combine", "sketch", max_items_tracked).alias(
            "sketch"
        ),
        F.sum("entries").alias("all_entries"),
    )
    top_items = call_function("approx_top_k_estimate", "sketch", top_k)
    return (
        merged.select(inline(top_items), "all_entries")
        .toDF("counterparty", "estimated_entries", "all_entries")
        .filter(col("estimated_entries") >= threshold * col("all_entries"))
    )


def _group_by_salted_keys(df: DataFrame, group_keys: Sequence[str]) -> GroupedData:
    """Group by the keys plus a partition-based salt, so that no single task merges all sketches."""
    salt = spark_partition_id() % _FIRST_LEVEL_MERGES
    return df.withColumn("_part", salt).groupBy(*group_keys, "_part")
