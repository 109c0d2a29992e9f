"""Parse a sheet's string columns into typed columns. Already typed columns are not parsed."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bround, col, inline, struct

from daybook.functions.dates import day_first_date, year_first_timestamp
from daybook.functions.money import digits_money, signed_money

_PARSER_POLICY = "spark.sql.legacy.timeParserPolicy"


def clean_money(df: DataFrame, columns: Iterable[str], places: int = 2) -> DataFrame:
    """Parse the columns as signed monetary amounts."""
    return _convert_columns(df, columns, lambda name: signed_money(name, places))


def clean_money_digits(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse the columns as unsigned monetary amounts."""
    return _convert_columns(df, columns, digits_money, if_typed=F.abs)


def clean_dates(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse the columns as day-first dates."""
    if df.sparkSession.conf.get(_PARSER_POLICY).upper() == "LEGACY":
        raise RuntimeError(
            f"With {_PARSER_POLICY}=LEGACY, some valid dates would be read as null"
        )
    return _convert_columns(df, columns, day_first_date)


def clean_timestamps(
    df: DataFrame, columns: Iterable[str], as_date: bool = False
) -> DataFrame:
    """Parse the columns as year-first timestamps, casting to date if ``as_date`` is set."""
    dtype = "date" if as_date else "timestamp_ntz"
    return _convert_columns(
        df,
        columns,
        lambda name: year_first_timestamp(name).cast(dtype),
        if_typed=lambda name: col(name).cast(dtype),
    )


def round_money(df: DataFrame, columns: Iterable[str], places: int = 2) -> DataFrame:
    """Round amounts to ``places`` decimal places using half-even (banker's) rounding."""
    dtype = f"decimal(28,{places})"
    return df.withColumns({name: bround(name, places).cast(dtype) for name in columns})


def add_pushdown_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Block predicate pushdown on these columns so downstream filters do not recompute them.

    Spark pushes a filter below a projection by inlining the column's expression at every
    reference, so a range filter on a parsed date would parse each value four times. Filters on a
    generator's output cannot be pushed down; those on other columns still reach the scan.
    """
    other_columns = [name for name in df.columns if name not in columns]
    return df.select(*other_columns, inline(array(struct(*columns)))).select(
        *df.columns
    )


def get_string_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [name for name, dtype in df.dtypes if dtype == "string"]


def _convert_columns(
    df: DataFrame,
    columns: Iterable[str],
    if_string: Callable[[str], Column],
    if_typed: Callable[[str], Column] = col,
) -> DataFrame:
    string_columns = get_string_columns(df)
    return df.withColumns(
        {
            name: (if_string if name in string_columns else if_typed)(name)
            for name in columns
        }
    )
