"""Ingest all sheet exports from one inbox, routing each file by header or quarantining it."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    isnull,
    lit,
    sort_array,
    transform,
    when,
)

from daybook.concurrency import for_each
from daybook.functions.rows import to_string_array
from daybook.operators.totals import union_tables
from daybook.sources import folders
from daybook.sources.arrivals import (
    FILES_PER_BATCH,
    append_idempotent,
    init_table,
    watch_exports,
)
from daybook.sources.exports import ScannedExports
from daybook.sources.schemas import SCHEMAS, SHEET_HEADERS, ddl
from daybook.sources.sheets import is_valid_row, cast_cells
from daybook.sources.tables import read_table
from daybook.sources.workspace import Stage
from daybook.streaming.live import LiveResult

SHEETS = tuple(SHEET_HEADERS)
QUARANTINE = "quarantine"

_QUARANTINE_SCHEMA = {
    "file": "string",
    "file_name": "string",
    "header": "array<string>",
    "reason": "string",
    "delivery": "bigint",
}


def stream_inbox(
    spark: SparkSession,
    inbox_dir: str,
    data_dir: str,
    headers: Mapping[str, Mapping[str, str]] | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> LiveResult:
    """Stream CSV files from ``inbox_dir`` into one table per sheet under ``data_dir``.

    A file is routed to the sheet whose columns exactly match its headers, in any order. ``headers``
    overrides the expected headers by sheet and column. Loading is all-or-nothing per file: a file
    that matches no sheet or has an invalid row is recorded in the ``quarantine`` table with its
    header and the reason, and the stream continues. Blank files are ignored, and the inbox is
    never modified.

    The result has one row per loaded row, with its ``sheet`` and its ``cells`` as strings.
    """
    expected_headers = {
        sheet: [
            (headers or {}).get(sheet, {}).get(column, column)
            for column in SCHEMAS[sheet]
        ]
        for sheet in SHEETS
    }
    schemas = {
        QUARANTINE: _QUARANTINE_SCHEMA,
        **{sheet: SCHEMAS[sheet] for sheet in SHEETS},
    }
    paths = {name: folders.child(data_dir, f"{name}.parquet") for name in schemas}
    for_each(
        spark, lambda name: init_table(spark, paths[name], ddl(schemas[name])), paths
    )

    def process_batch(exports: ScannedExports, batch_id: int, stage: Stage) -> None:
        files = stage(_route_files(exports, expected_headers))
        files = files.withColumn("delivery", lit(batch_id).cast("long"))

        def load_table(table: str) -> None:
            table_files = files.filter(col("table") == table)
            if table == QUARANTINE:
                rows = table_files.select(*_QUARANTINE_SCHEMA)
            else:
                rows = exports.rows(table_files.select("file", "header", "places"))
                rows = rows.select(*cast_cells(SCHEMAS[table]))
            append_idempotent(rows, paths[table], batch_id)

        for_each(
            spark,
            load_table,
            [row.table for row in files.select("table").distinct().collect()],
        )

    def read_result() -> DataFrame:
        return union_tables(
            read_table(spark, data_dir, sheet).select(
                lit(sheet).alias("sheet"),
                to_string_array(SCHEMAS[sheet]).alias("cells"),
            )
            for sheet in SHEETS
        )

    checkpoint_dir = folders.child(data_dir, "checkpoint")
    query = watch_exports(
        spark, inbox_dir, process_batch, checkpoint_dir, every, files_per_batch
    )
    return LiveResult(query, read_result)


def _route_files(
    exports: ScannedExports, expected: Mapping[str, list[str]]
) -> DataFrame:
    """Add each file's target ``table``, column indices (``places``) and quarantine ``reason``."""

    def case_by_sheet(values: Mapping[str, Column]) -> Column:
        return coalesce(
            *[when(col("sheet") == sheet, values[sheet]) for sheet in values]
        )

    def matches_headers(headers: list[str]) -> Column:
        return col("quotes_close") & (sort_array("header") == sort_array(lit(headers)))

    sheet = coalesce(
        *[when(matches_headers(headers), name) for name, headers in expected.items()]
    )
    sheet_headers = case_by_sheet(
        {name: lit(headers) for name, headers in expected.items()}
    )
    indices = transform(
        sheet_headers, lambda header: array_position("header", header).cast("int") - 1
    )
    files = exports.files.withColumn("sheet", sheet).withColumn("places", indices)

    rows = exports.rows(
        files.dropna(subset="sheet").select("file", "header", "sheet", "places")
    )
    invalid_rows = rows.filter(
        ~case_by_sheet({name: is_valid_row(SCHEMAS[name]) for name in expected})
    )
    first_invalid_rows = invalid_rows.groupBy("file").agg(
        F.min("position").alias("flawed_row")
    )
    reason = (
        when(~col("quotes_close"), "a quote is not closed")
        .when(isnull("sheet"), "no sheet has these headers")
        .otherwise(concat(lit("row "), "flawed_row", lit(" cannot be read")))
    )
    target_table = when(isnull("reason"), col("sheet")).otherwise(QUARANTINE)
    validated_files = files.join(first_invalid_rows, "file", "left").withColumn(
        "reason", reason
    )
    return validated_files.withColumn("table", target_table)
