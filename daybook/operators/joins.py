"""Skew-resistant joins for data where one key accounts for a large share of the rows."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    equal_null,
    explode,
    last,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from daybook.functions.missing import ColumnOrName
from daybook.functions.rows import literal
from daybook.operators.skew import (
    HotKey,
    has_small_sources,
    find_hot_keys,
    count_rows_by_key,
    compute_salt_grids,
    get_shuffle_partitions,
    will_be_broadcast,
)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    left_id: ColumnOrName | None = None,
    right_id: ColumnOrName | None = None,
    nulls_match: bool = False,
    left_keys_like: DataFrame | None = None,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Equi-join with hot keys salted. Returns the left columns, then the non-key right columns.

    Pass a row id for each side that has duplicate keys. Rows with a hot key are assigned to salt
    buckets by id hash, and matching rows on the other side are replicated to every bucket. If only
    one side has duplicates, hot keys are detected from a sample. Otherwise all keys are counted,
    hot keys are identified by join output size, and both sides are salted in a 2D grid. Small
    inputs are not salted.

    Adaptive query execution (AQE) alone is not enough: it cannot split a join that reads directly
    from an aggregation on the same key, which is the common case here. Salting forces a new
    shuffle on both sides, which lets AQE handle any remaining skew.

    ``left_keys_like`` is a DataFrame with the same keys as ``left`` that is cheaper to scan.
    ``counts`` is the precomputed ``count_rows_by_key`` result for the two sides, if available.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"Unsupported join type: {how}")
    if (right_id is not None or counts is not None) and how in ("semi", "anti"):
        raise ValueError("Give a semi or anti join distinct keys on the right")
    if not nulls_match:
        has_key = _all_of([col(key).isNotNull() for key in keys])
        right = right.filter(has_key)
        if counts is not None:
            counts = counts.withColumn(
                "right_rows", col("right_rows") * has_key.cast("int")
            )

    output_columns = list(left.columns)
    if how in ("inner", "left"):
        output_columns += [name for name in right.columns if name not in keys]

    join_keys = list(keys)
    left_key_source = left if left_keys_like is None else left_keys_like
    if counts is not None or (left_id is not None and right_id is not None):
        if not (has_small_sources(left) and has_small_sources(right)):
            counts = (
                count_rows_by_key(left_key_source, right, keys)
                if counts is None
                else counts
            )
            if not (grids := compute_salt_grids(counts, keys)).isEmpty():
                join_keys += ["_left_salt", "_right_salt"]
                left, right = _salt_both_sides(
                    left, right, keys, grids, left_id, right_id
                )
    elif left_id is not None and not (
        has_small_sources(left) or will_be_broadcast(right)
    ):
        if hot_keys := find_hot_keys(left_key_source, keys):
            join_keys.append("_left_salt")
            left, right = _salt_and_replicate(
                left, right, left_id, _pieces(keys, hot_keys), "_left_salt"
            )
    elif right_id is not None and not has_small_sources(right):
        # Hot keys must not be stale, because replicated rows are assumed to have a match.
        if hot_keys := find_hot_keys(right, keys, fresh=True):
            join_keys.append("_right_salt")
            right, left = _salt_and_replicate(
                right, left, right_id, _pieces(keys, hot_keys), "_right_salt"
            )
            left = left.withColumn("_right_pieces", _pieces(keys, hot_keys))

    joined = _equi_join(left, right, join_keys, how, nulls_match)
    if "_right_salt" in join_keys and how == "left":
        # A replicated row matches in at least one salt bucket, so drop its unmatched replicas.
        joined = joined.filter("_right_pieces = 1 OR _right_salt_other IS NOT NULL")
    return joined.select(*output_columns)


def asof_join(
    facts: DataFrame,
    timeline: DataFrame,
    fact_date: str,
    timeline_date: str,
    *,
    by: Sequence[str],
    fact_id: ColumnOrName,
) -> DataFrame:
    """Join each fact to the latest timeline row in its group on or before the fact's date.

    ``timeline`` must have at most one row per ``by`` group and day. Unmatched facts get nulls,
    and null dates and keys never match.

    The window runs over each group's distinct dates, so its size is bounded by the number of days
    regardless of the number of facts. The results are equi-joined back to the facts.
    """
    value_columns = [name for name in timeline.columns if name not in by]
    lookup_keys = facts.select(*by, fact_date).distinct().dropna()
    timeline_rows = timeline.dropna(subset=[*by, timeline_date]).select(
        *by, col(timeline_date).alias(fact_date), struct(*value_columns).alias("_mark")
    )
    is_lookup_row = col("_mark").isNull()
    running_window = (
        Window.partitionBy(*by)
        .orderBy(fact_date, is_lookup_row)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matches = (
        lookup_keys.unionByName(timeline_rows, allowMissingColumns=True)
        .withColumn("_answer", last("_mark", ignorenulls=True).over(running_window))
        .filter(is_lookup_row & col("_answer").isNotNull())
        .select(*by, fact_date, "_answer.*")
    )
    return salted_join(facts, matches, [*by, fact_date], left_id=fact_id)


def _equi_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str, nulls_match: bool
) -> DataFrame:
    """Join on identically named columns, suffixing the right join keys with ``_other``."""
    equals = equal_null if nulls_match else operator.eq
    right = right.withColumnsRenamed({key: f"{key}_other" for key in on})
    return left.join(
        right, _all_of([equals(col(key), col(f"{key}_other")) for key in on]), how
    )


def _salt_both_sides(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    grids: DataFrame,
    left_id: ColumnOrName | None,
    right_id: ColumnOrName | None,
) -> tuple[DataFrame, DataFrame]:
    """Salt each side along its own axis of a hot key's grid and replicate it along the other."""
    left, right = (
        _equi_join(side, broadcast(grids), keys, "left", nulls_match=True)
        .drop(*[f"{key}_other" for key in keys])
        .fillna(1, ["_left_pieces", "_right_pieces"])
        for side in (left, right)
    )
    left_id, right_id = (
        lit(0) if row_id is None else row_id for row_id in (left_id, right_id)
    )
    left, right = _salt_and_replicate(
        left, right, left_id, col("_left_pieces"), "_left_salt"
    )
    right, left = _salt_and_replicate(
        right, left, right_id, col("_right_pieces"), "_right_salt"
    )
    # Repartition explicitly, or AQE would coalesce the salt buckets based on their small input size.
    n_partitions = get_shuffle_partitions(left.sparkSession)
    left = left.repartition(n_partitions, *keys, "_left_salt", "_right_salt")
    return left, right.drop("_left_pieces", "_right_pieces")


def _salt_and_replicate(
    skewed: DataFrame,
    other: DataFrame,
    row_id: ColumnOrName,
    n_buckets: Column,
    salt_column: str,
) -> tuple[DataFrame, DataFrame]:
    """Hash the skewed side into salt buckets and replicate the other side to every bucket."""
    salted = skewed.withColumn(salt_column, pmod(F.hash(row_id), n_buckets))
    replicated = other.withColumn(salt_column, explode(sequence(lit(0), n_buckets - 1)))
    return salted, replicated


def _pieces(keys: Sequence[str], hot_keys: Sequence[HotKey]) -> Column:
    """Return the number of salt buckets for each row's key."""

    def matches_key(values: tuple) -> Column:
        return _all_of(
            [col(key).eqNullSafe(literal(value)) for key, value in zip(keys, values)]
        )

    return coalesce(
        *[when(matches_key(key.values), key.pieces) for key in hot_keys], lit(1)
    )


def _all_of(conditions: Sequence[Column]) -> Column:
    return reduce(operator.and_, conditions)
