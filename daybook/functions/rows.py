"""Helpers for building struct, array and literal expressions."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import array, col, lit, struct

from daybook.functions.missing import ColumnOrName, as_column


def to_struct(**fields: ColumnOrName) -> Column:
    """Build a struct, using the keyword names as field names."""
    return struct(*[as_column(value).alias(name) for name, value in fields.items()])


def to_string_array(columns: Iterable[str]) -> Column:
    """Build an array of the named columns cast to strings, preserving nulls."""
    return array(*[col(name).cast("string") for name in columns])


def literal(value: object) -> Column:
    """Convert a collected value to a literal. Unlike ``lit``, this supports years before 1000."""
    return lit(value.isoformat()).cast("date") if type(value) is date else lit(value)
