"""Null handling for cases where accounting rules differ from SQL semantics.

SQL aggregates ignore nulls, so incomplete data can produce a total that looks complete.
The strict aggregates in this module propagate nulls instead.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def is_in(column: ColumnOrName, values: Iterable) -> Column:
    """Test membership, returning false for null input so the result is safe to negate."""
    column = as_column(column)
    return column.isNotNull() & column.isin(list(values))


def null_count(column: ColumnOrName) -> Column:
    """Count the null values in a group."""
    return count_if(as_column(column).isNull())


def strict_sum(column: ColumnOrName) -> Column:
    """Return the sum of a group, or null if any value is null."""
    return when(null_count(column) == 0, F.sum(column))


def strict_max(column: ColumnOrName) -> Column:
    """Return the maximum of a group, or null if any value is null."""
    return when(null_count(column) == 0, F.max(column))


def or_zero(column: ColumnOrName) -> Column:
    """Replace nulls with zero."""
    return coalesce(column, lit(0))
