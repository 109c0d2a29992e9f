"""Read spreadsheet CSV exports with header rows, preserving the raw text of each cell."""

import operator
import re
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_position,
    assert_true,
    col,
    format_string,
    get,
    lit,
    lower,
    regexp_replace,
    transform,
    trim,
    when,
)

from daybook.operators.ordering import running_totals
from daybook.sources.exports import ScannedExports, cell, scan_exports
from daybook.sources.schemas import SCHEMAS, SHEET_HEADERS

# The column that holds the sheet row number, for tables that have one.
ROW_ID_COLUMNS = {"cash_book": "entry_id", "bank_statement": "bank_order"}

# Word separators allowed in a header.
_HEADER_SEPARATOR_PATTERN = "[ ._]+"


class MissingColumnError(ValueError):
    """An input table is missing a required column."""


class MalformedExportError(ValueError):
    """An export is not valid spreadsheet-style CSV."""


def read_sheet(
    spark: SparkSession,
    path: str,
    table_name: str,
    headers: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a table's CSV exports, mapping their headers to the table's column names.

    Columns are matched by sheet header or column name, ignoring case and treating spaces, dots
    and underscores as equivalent. ``headers`` overrides the expected headers by column name.
    Column order and line endings may differ between files. Extra columns in the first file are
    kept as strings. Empty cells are null.

    A missing header or an unclosed quote raises immediately. A row with the wrong number of
    cells or an unparseable id raises only when it is evaluated.
    """
    return parse_sheet(scan_exports(spark, [path]), table_name, headers)


def parse_sheet(
    exports: ScannedExports, table_name: str, headers: Mapping[str, str] | None = None
) -> DataFrame:
    """Like ``read_sheet``, but parse exports that have already been scanned."""
    column_headers = _resolve_headers(table_name, SCHEMAS[table_name], headers)
    first_header, indices = _validate_layout(exports, column_headers)
    columns_by_index = dict(zip(indices, column_headers))
    used_names = {
        _normalise_header(text) for pair in column_headers.items() for text in pair
    } | {""}
    for index, header in enumerate(first_header):
        if _normalise_header(header) not in used_names:
            used_names.add(_normalise_header(header))
            columns_by_index[index], column_headers[header] = header, header
    types = {
        column: SCHEMAS[table_name].get(column, "string")
        for _, column in sorted(columns_by_index.items())
    }
    column_headers = {column: column_headers[column] for column in types}
    raw_df = exports.rows(
        exports.files.select("file", "header", _places(column_headers))
    )
    return _assert_valid_rows(raw_df, types).select(*cast_cells(types))


def read_numbered_sheet(
    spark: SparkSession,
    path: str,
    table_name: str,
    headers: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read exports that have no row ids, and number their rows in sheet order.

    Returns ``row_no``, ``file_name``, the ``position`` in that file, and the table's columns. Rows
    are numbered from 1 by file name and position, and that number is also the table's row id.
    """
    types = {
        column: SCHEMAS[table_name][column] for column in get_export_columns(table_name)
    }
    numbered_df = parse_numbered_rows(
        scan_exports(spark, [path]), table_name, types, headers
    )
    columns = [col(c if c in types else "row_no").alias(c) for c in SCHEMAS[table_name]]
    return numbered_df.select("row_no", "file_name", "position", *columns)


def parse_numbered_rows(
    exports: ScannedExports,
    table_name: str,
    types: Mapping[str, str],
    headers: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return ``row_no``, ``file_name``, ``position`` and the given columns cast to ``types``."""
    column_headers = _resolve_headers(table_name, types, headers)
    _validate_layout(exports, column_headers)
    files_df = running_totals(
        exports.files, {"through": "n_rows"}, ["file_name", "file"]
    )
    row_offset = (col("through") - col("n_rows")).alias("earlier")
    raw_df = exports.rows(
        files_df.select(
            "file", "file_name", "header", row_offset, _places(column_headers)
        )
    )
    row_no = (col("earlier") + col("position")).alias("row_no")
    return _assert_valid_rows(raw_df, types).select(
        row_no, "file_name", "position", *cast_cells(types)
    )


def get_export_columns(table_name: str) -> list[str]:
    """Return the table's column names, excluding its row id column."""
    return [
        column
        for column in SCHEMAS[table_name]
        if column != ROW_ID_COLUMNS.get(table_name)
    ]


def cast_cells(types: Mapping[str, str]) -> list[Column]:
    """Cast cells to the given columns. ``places`` must list their indices in ``types`` order."""
    columns = zip(_extract_cells(types), types.items())
    return [text.try_cast(dtype).alias(name) for text, (name, dtype) in columns]


def is_valid_row(types: Mapping[str, str]) -> Column:
    """Return a predicate for well-formed rows whose non-null cells all cast to ``types``."""
    non_string_cells = [
        (text, dtype)
        for text, dtype in zip(_extract_cells(types), types.values())
        if dtype != "string"
    ]
    cast_checks = [
        text.isNull() | text.try_cast(dtype).isNotNull()
        for text, dtype in non_string_cells
    ]
    return reduce(operator.and_, cast_checks, col("is_sound"))


def _extract_cells(types: Mapping[str, str]) -> list[Column]:
    return [cell(get("places", index)) for index in range(len(types))]


def _assert_valid_rows(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    template = "Row %d of %s is malformed, has the wrong number of cells, or has an unreadable number"
    message = format_string(template, "position", "file")
    return df.filter(assert_true(is_valid_row(types), message).isNull())


def _resolve_headers(
    table_name: str, columns: Iterable[str], overrides: Mapping[str, str] | None
) -> dict[str, str]:
    headers = {**SHEET_HEADERS.get(table_name, {}), **(overrides or {})}
    return {column: headers.get(column, column) for column in columns}


def _places(column_headers: Mapping[str, str]) -> Column:
    """Return each column's zero-based index in a file, by header then by name; -1 if missing."""
    file_headers = transform(
        "header",
        lambda h: regexp_replace(lower(trim(h)), _HEADER_SEPARATOR_PATTERN, "_"),
    )

    def find_index(name_pair: Column) -> Column:
        header_pos, name_pos = (
            array_position(file_headers, name_pair[i]) for i in (0, 1)
        )
        return when(header_pos > 0, header_pos).otherwise(name_pos).cast("int") - 1

    name_pairs = [
        [_normalise_header(header), _normalise_header(column)]
        for column, header in column_headers.items()
    ]
    return transform(lit(name_pairs), find_index).alias("places")


def _validate_layout(
    exports: ScannedExports, column_headers: Mapping[str, str]
) -> tuple[list[str], Sequence[int]]:
    """Return the first file's header and column indices, or raise for one of the invalid files."""
    layouts_df = exports.files.select(
        "file", "quotes_close", "header", _places(column_headers)
    )
    layout = layouts_df.orderBy(
        "quotes_close", ~array_contains("places", -1), "file"
    ).first()
    if layout is None:
        raise FileNotFoundError(
            f"There is no export with the headers {list(column_headers.values())}"
        )
    if not layout.quotes_close or layout.header is None:
        raise MalformedExportError(f"{layout.file} has a stray quote")
    if missing := [
        header
        for header, index in zip(column_headers.values(), layout.places)
        if index < 0
    ]:
        raise MissingColumnError(
            f"{layout.file} lacks the headers {missing}; it has {layout.header}"
        )
    return layout.header, layout.places


def _normalise_header(header: str) -> str:
    return re.sub(_HEADER_SEPARATOR_PATTERN, "_", header.strip(" ").lower())
