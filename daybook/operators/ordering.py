"""Line numbers, running totals and previous values over sequences of any length.

A plain window puts a whole group, or the whole table, into one task. These operators
range-partition the data into partitions of similar size, compute within each partition, and then
join each partition to a one-row summary of the preceding ones. The partitions are checkpointed,
because their boundaries come from a sample and must not change between the two steps.

All orderings are ascending with nulls last, and must not contain ties.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    last,
    lead,
    max_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from daybook.functions.missing import ColumnOrName, as_column, or_zero
from daybook.operators.joins import salted_join
from daybook.operators.skew import target_partition_count
from daybook.sources.workspace import freeze

# monotonically_increasing_id stores the row counter in its low 33 bits and the partition id above.
ROWS_PER_PARTITION = 1 << 33


def sort_report(df: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Sort the rows ascending with nulls last, comparing strings by code point."""
    return df.orderBy(*_asc_nulls_last(order))


def number_rows(
    df: DataFrame, order: Sequence[ColumnOrName], section: str | None = None
) -> DataFrame:
    """Sort the rows and prepend a 1-based ``line_no`` column.

    The result stays sorted, so it can be written without another shuffle. Numbering restarts
    for each ``section``, a column with a small, fixed set of values, such as report names.
    For data-dependent groups, use ``running_totals`` over a literal 1.
    """
    section_cols = [section] if section else []
    sorted_df = freeze(
        sort_report(df, [*section_cols, *order]).withColumns(
            {"_slice": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    sizes = sorted_df.groupBy("_slice", *section_cols).agg(
        count("*").alias("_rows"), F.min("_serial").alias("_first")
    )
    prior_rows = or_zero(
        F.sum("_rows").over(_cumulative_window(section_cols, ["_slice"], -1))
    )
    offsets = sizes.select(
        "_slice", *section_cols, (prior_rows - col("_first")).alias("_shift")
    )
    broadcast_offsets = broadcast(freeze(offsets))  # One row per partition and section.
    return salted_join(sorted_df, broadcast_offsets, ["_slice", *section_cols]).select(
        *section_cols,
        (col("_serial") + col("_shift") + 1).alias("line_no"),
        *[name for name in df.columns if name != section],
    )


def running_totals(
    df: DataFrame,
    values: Mapping[str, ColumnOrName],
    order: Sequence[ColumnOrName],
    by: Sequence[str] = (),
    split_groups: bool = True,
) -> DataFrame:
    """Add a cumulative sum per group for each of ``values``, including the current row.

    Disable ``split_groups`` only when every group fits in a single task. That saves a shuffle
    and the checkpoint.
    """

    def build_total_columns(partition_cols: Sequence[str]) -> dict[str, Column]:
        window = _cumulative_window(partition_cols, order, 0)
        return {
            name: or_zero(F.sum(value).over(window)) for name, value in values.items()
        }

    if not split_groups:
        return df.withColumns(build_total_columns(by))
    windowed = _apply_window_per_slice(df, by, order, build_total_columns)
    joined = _with_carry(windowed, by, {name: col(name) for name in values}, F.sum)
    result_cols = {
        name: (col(name) + or_zero(f"_carry.{name}")).cast(
            windowed.schema[name].dataType
        )
        for name in values
    }
    return joined.withColumns(result_cols).select(*df.columns, *values)


def with_previous_values(
    df: DataFrame,
    values: Mapping[str, ColumnOrName],
    order: Sequence[ColumnOrName],
    by: Sequence[str] = (),
    split_groups: bool = True,
) -> DataFrame:
    """Add the previous non-null value within the group for each of ``values``.

    A struct is never null, so it always comes from the immediately preceding row.
    See ``running_totals`` for ``split_groups``.
    """

    def last_non_null(value: ColumnOrName) -> Column:
        return last(value, ignorenulls=True)

    def build_lag_columns(partition_cols: Sequence[str]) -> dict[str, Column]:
        window = _cumulative_window(partition_cols, order, -1)
        return {
            name: last_non_null(value).over(window) for name, value in values.items()
        }

    if not split_groups:
        return df.withColumns(build_lag_columns(by))
    windowed = _apply_window_per_slice(df, by, order, build_lag_columns)
    carry_cols = {name: coalesce(value, name) for name, value in values.items()}
    joined = _with_carry(windowed, by, carry_cols, last_non_null)
    result_cols = {name: coalesce(name, f"_carry.{name}") for name in values}
    return joined.withColumns(result_cols).select(*df.columns, *values)


def count_preceding_in_partition(flag: Column, id_col: str) -> Column:
    """Count the preceding flagged rows in the partition, without the shuffle a window needs.

    ``id_col`` is a column of ``monotonically_increasing_id``. That id increments only when it is
    evaluated, so one in each branch counts the rows that take that branch. Materialize the result
    before relying on it, as recomputation may partition the rows differently.
    """
    flagged_count = monotonically_increasing_id() % ROWS_PER_PARTITION
    return when(flag, flagged_count).otherwise(
        col(id_col) - monotonically_increasing_id()
    )


def _apply_window_per_slice(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    build_columns: Callable[[Sequence[str]], dict[str, Column]],
) -> DataFrame:
    """Range-partition the rows and evaluate window columns within each partition."""
    num_partitions = target_partition_count(df)
    partition_cols = ["_slice", *by]
    # The second shuffle maps each partition to itself. It tells the window that rows with the same
    # _slice are co-located, whereas hash partitioning would send several ranges to one task.
    partitioned = (
        df.repartitionByRange(num_partitions, *by, *_asc_nulls_last(order))
        .withColumn("_slice", spark_partition_id())
        .repartitionById(num_partitions, "_slice")
    )
    position = row_number().over(_cumulative_window(partition_cols, order, 0))
    return freeze(
        partitioned.withColumns(
            {"_position": position, **build_columns(partition_cols)}
        )
    )


def _with_carry(
    df: DataFrame,
    by: Sequence[str],
    carry_cols: Mapping[str, Column],
    agg_func: Callable[[str], Column],
) -> DataFrame:
    """Add a ``_carry`` struct that aggregates the group's values from preceding partitions.

    Only a partition's last group can continue into the next, so one row per partition is enough.
    """
    summary = struct(*by, *[value.alias(name) for name, value in carry_cols.items()])
    last_rows = (
        df.groupBy("_slice")
        .agg(max_by(summary, struct(*by, "_position")).alias("_tail"))
        .select(
            "_slice",
            "_tail.*",
            lead("_slice").over(Window.orderBy("_slice")).alias("_next"),
        )
    )
    window = _cumulative_window(by, ["_slice"], 0)
    carry = struct(*[agg_func(name).over(window).alias(name) for name in carry_cols])
    carry_df = last_rows.select("_next", *by, carry.alias("_carry"))
    broadcast_carry = broadcast(carry_df.withColumnRenamed("_next", "_slice"))
    return salted_join(df, broadcast_carry, ["_slice", *by], nulls_match=True)


def _cumulative_window(
    partition_cols: Sequence[str], order: Sequence[ColumnOrName], frame_end: int
) -> WindowSpec:
    window = Window.partitionBy(*partition_cols).orderBy(*_asc_nulls_last(order))
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


def _asc_nulls_last(order: Sequence[ColumnOrName]) -> list[Column]:
    return [as_column(column).asc_nulls_last() for column in order]
