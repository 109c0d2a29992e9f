"""DataFrame and column helpers that make no assumptions about the caller's other column names."""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    forall,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    struct,
    translate,
    when,
    xxhash64,
)

from daybook.functions.missing import ColumnOrName
from daybook.operators.joins import salted_join

BROADCAST_ROWS = 250_000


def column(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots."""
    return col("`" + name.replace("`", "``") + "`")


def clean_text_column(name: str) -> Column:
    """Cast to string, mapping null to empty text and invalid UTF-8 to replacement characters."""
    return coalesce(make_valid_utf8(column(name).cast("string")), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z, leaving all other characters unchanged."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    # For pure ASCII text, F.lower is equivalent and much faster.
    return when(length(text) == octet_length(text), lower(text)).otherwise(translated)


def fingerprint(*values: ColumnOrName) -> Column:
    """Compute a 128-bit hash to use as a join or grouping key in place of long values."""
    return concat_ws(":", F.hex(xxhash64(*values)), F.hex(xxhash64(lit(1), *values)))


def is_finite(vector: Column) -> Column:
    """Check that a vector is non-null and all its elements are non-null and finite."""
    all_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vector.isNotNull() & all_finite


def pack(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add the given working columns beside it."""
    return df.select(
        struct("*").alias("row"), *[c.alias(name) for name, c in columns.items()]
    )


def unpack(packed: DataFrame, **results: Column) -> DataFrame:
    """Restore the columns nested in ``row`` and add ``results``, replacing same-named columns."""
    result_columns = {
        name.lower(): value.alias(name) for name, value in results.items()
    }
    row_columns = [
        result_columns.pop(name.lower(), col("row")[name].alias(name))
        for name in packed.schema["row"].dataType.names
    ]
    return packed.select(*row_columns, *result_columns.values())


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    row_id: ColumnOrName | None,
) -> DataFrame:
    """Null-safe join a DataFrame that is costly to shuffle to a narrow, materialised lookup table.

    The lookup table is counted, and broadcast only if it has at most ``BROADCAST_ROWS`` rows.
    Otherwise a shuffle join is used, with hot keys salted by ``row_id``.
    """
    if lookup.count() <= BROADCAST_ROWS:
        return salted_join(df, broadcast(lookup), keys, how, nulls_match=True)
    return salted_join(df, lookup, keys, how, left_id=row_id, nulls_match=True)
