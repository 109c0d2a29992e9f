"""Row filters and column projections that follow the books' null-handling rules."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, isnotnull, isnull, lit, when

from daybook.functions.missing import is_in
from daybook.functions.rows import literal


def select_column_range(
    df: DataFrame, first: str, last: str, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Select the columns from ``first`` through ``last``, plus ``extra_cols``."""
    range_cols = df.columns[df.columns.index(first) : df.columns.index(last) + 1]
    if not range_cols:
        raise ValueError(f"Column {last} comes before column {first}")
    return df.drop(
        *[name for name in df.columns if name not in (*extra_cols, *range_cols)]
    )


def project(
    df: DataFrame,
    rename: Mapping[str, str] | None = None,
    drop: Sequence[str] = (),
    front: Sequence[str] = (),
) -> DataFrame:
    """Rename and drop columns, then move those named in ``front`` before the rest."""
    df = df.withColumnsRenamed(dict(rename or {})).drop(*drop)
    return df.select(*front, *[name for name in df.columns if name not in front])


def filter_to_period(
    df: DataFrame,
    column: str,
    start: date | None = None,
    end: date | None = None,
    start_exclusive: bool = False,
) -> DataFrame:
    """Keep rows dated from ``start`` (inclusive by default) to ``end`` (exclusive)."""
    date_col = col(column)
    if start is not None:
        df = df.filter(date_col > start if start_exclusive else date_col >= start)
    return df if end is None else df.filter(date_col < end)


def filter_to_batch_range(
    history: DataFrame, batch: DataFrame, column: str
) -> DataFrame:
    """Keep history rows where ``column`` is null or within the batch's min/max range.

    Ids and dates increase over time, so Parquet predicate pushdown skips most of the history.
    """
    min_value, max_value = map(literal, batch.agg(F.min(column), F.max(column)).first())
    return history.filter(isnull(column) | col(column).between(min_value, max_value))


def filter_values(
    df: DataFrame, column: str, values: Iterable, exclude: bool = False
) -> DataFrame:
    """Keep rows matching ``values``, or with ``exclude``, all other rows including nulls."""
    is_listed = is_in(column, values)
    return df.filter(~is_listed if exclude else is_listed)


def filter_valid_keys(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows in which all the columns are non-null and, if floating point, finite."""
    dtypes = dict(df.dtypes)
    for name in columns:
        is_float = dtypes[name] in ("float", "double")
        df = df.filter(
            F.abs(name) < float("inf") if is_float else col(name).isNotNull()
        )
    return df


def label_rows(
    df: DataFrame, label_col: str, conditions: Mapping[object, Column]
) -> DataFrame:
    """Explode each row into one row per matching condition, with its label in ``label_col``."""
    labels = array(
        *[when(condition, lit(label)) for label, condition in conditions.items()]
    )
    return df.withColumn(label_col, explode(labels)).filter(isnotnull(label_col))


def filter_by_sign(df: DataFrame, column: str, positive: bool) -> DataFrame:
    """Keep positive amounts, or negative amounts as absolute values. Zeros are always dropped."""
    amount = col(column)
    return (
        df.filter(amount > 0)
        if positive
        else df.filter(amount < 0).withColumn(column, -amount)
    )


def filter_equal_or_null(df: DataFrame, column: str, value: object) -> DataFrame:
    """Keep rows where ``column`` equals ``value`` or is null, as an unknown value might match."""
    return df.filter((col(column) == value) | col(column).isNull())


def differs(
    df: DataFrame, left: str, right: str, tolerance: Decimal = Decimal(0)
) -> DataFrame:
    """Keep rows where the two amounts differ by more than ``tolerance``, or exactly one is null."""
    null_mismatch = col(left).isNull() != col(right).isNull()
    return df.filter(null_mismatch | (F.abs(col(left) - col(right)) > tolerance))
