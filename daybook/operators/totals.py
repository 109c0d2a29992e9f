"""Aggregation by key and pivot tables."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from daybook.functions.missing import or_zero, strict_sum
from daybook.functions.money import TOTAL


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def net_by_key(df: DataFrame, key: str, value_cols: Sequence[str]) -> DataFrame:
    """Sum each value column per key, ignoring nulls. A sum of zero is returned as null."""
    net_cols = [
        when(F.sum(name) != 0, F.sum(name)).cast(TOTAL).alias(name)
        for name in value_cols
    ]
    return df.groupBy(key).agg(*net_cols)


def total_by(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Sum ``value_col`` per key as ``total``, which is null if any of the key's values is null."""
    return df.groupBy(*keys).agg(strict_sum(value_col).alias("total"))


def pivot_totals(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    value_col: str,
    pivot_values: Sequence[str],
) -> DataFrame:
    """Pivot and sum ``value_col``. A cell is zero if it has no rows or any null value."""

    def build_pivot_sum(pivot_value: str):
        amount = when(col(pivot_col) == pivot_value, col(value_col)).otherwise(0)
        return or_zero(strict_sum(amount)).cast(TOTAL).alias(pivot_value)

    return df.groupBy(*keys).agg(*map(build_pivot_sum, pivot_values))


def pivot_rows(df: DataFrame, pivot_col: str, value_col: str) -> DataFrame:
    """Pivot ``value_col`` into one column per value of ``pivot_col``, without aggregating rows.

    For text output, ``write_pivoted_tsv`` avoids building an expression per column.
    """
    pivot_values = get_pivot_values(df, pivot_col)
    pivoted = [
        when(col(pivot_col) == value, col(value_col)).alias(value)
        for value in pivot_values
    ]
    return df.select(
        *[name for name in df.columns if name not in (pivot_col, value_col)], *pivoted
    )


def get_pivot_values(df: DataFrame, column: str) -> list[str]:
    """Return a column's sorted, distinct non-null values for use as pivot column names."""
    return sorted(row[0] for row in df.select(column).distinct().dropna().collect())
