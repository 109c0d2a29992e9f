"""Key-based operators: set differences, duplicate detection and latest snapshots.

These aggregate and join back instead of using a window partitioned by the key, which would send
all rows of a hot key to a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    sequence,
    struct,
    when,
)

from daybook.functions.missing import strict_max
from daybook.operators.joins import salted_join
from daybook.operators.selection import filter_valid_keys
from daybook.operators.skew import target_partition_count

_COPIES_PER_BLOCK = 10_000


def key_set_difference(
    counts: DataFrame, key: str, left_name: str, right_name: str
) -> DataFrame:
    """Return the keys from ``count_rows_by_key``, including null, that are ``only_in`` one table."""
    only_in = when(col("right_rows") == 0, left_name).otherwise(right_name)
    return counts.filter("left_rows = 0 OR right_rows = 0").select(
        key, only_in.alias("only_in")
    )


def find_duplicate_keys(
    df: DataFrame, key: str, row_id: str, counts: DataFrame | None = None
) -> DataFrame:
    """Return rows with a duplicated, non-missing key, adding its row count as ``rows_with_id``.

    ``counts`` is an optional materialised table of row counts per key.
    """
    valid_df = filter_valid_keys(df, key)
    join_counts = None
    if counts is None:
        counts = valid_df.groupBy(key).count()
    else:
        join_counts = (
            filter_valid_keys(counts, key)
            .toDF(key, "left_rows")
            .withColumn("right_rows", lit(1))
        )
    duplicate_keys = counts.toDF(key, "rows_with_id").filter("rows_with_id > 1")
    return salted_join(
        valid_df, duplicate_keys, [key], "inner", left_id=row_id, counts=join_counts
    )


def get_latest_dates(df: DataFrame, key: str, as_of: str) -> DataFrame:
    """Return the latest date per key, including the null key. Keys with any null date are dropped."""
    return filter_valid_keys(df.groupBy(key).agg(strict_max(as_of).alias(as_of)), as_of)


def get_latest_snapshot(df: DataFrame, key: str, as_of: str) -> DataFrame:
    """Return all rows at each key's latest date, including ties and exact duplicates."""
    latest_dates = get_latest_dates(df, key, as_of)
    row_struct = struct(*df.columns)
    latest_rows = salted_join(
        count_copies(df),
        latest_dates,
        [key, as_of],
        "semi",
        left_id=row_struct,
        nulls_match=True,
    )
    return repeat_rows(latest_rows, "copies")


def count_copies(df: DataFrame) -> DataFrame:
    """Deduplicate rows and add a ``copies`` count, so each row's values can serve as a unique id."""
    return df.groupBy(*df.columns).agg(count("*").alias("copies"))


def repeat_rows(df: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row by its ``count_column`` value, splitting large counts across tasks."""
    offsets = sequence(lit(0), col(count_column) - 1, lit(_COPIES_PER_BLOCK))
    blocks = df.filter(col(count_column) > 0).withColumn("_start", explode(offsets))
    block_size = least(col(count_column) - col("_start"), lit(_COPIES_PER_BLOCK))
    repartitioned = blocks.repartition(target_partition_count(df), *blocks.columns)
    return repartitioned.withColumn(
        "_copy", explode(sequence(lit(1), block_size))
    ).drop(count_column, "_start", "_copy")
