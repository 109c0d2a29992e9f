"""Batch and streaming readers for input tables stored as Parquet or CSV exports with headers.

A data folder holds each table as ``<name>.parquet`` or ``<name>.csv``. Either may be a single
file or a folder of files. If the exports use custom headers, the folder's ``headers.json``
maps them by table and column, as in ``{"members": {"affiliated": "In college"}}``.
"""

import json
import re
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from daybook.concurrency import for_each
from daybook.sources import folders
from daybook.sources.arrivals import (
    FILES_PER_BATCH,
    append_idempotent,
    init_table,
    watch_exports,
)
from daybook.sources.exports import ScannedExports
from daybook.sources.schemas import SCHEMAS, ddl
from daybook.sources.sheets import MissingColumnError, read_sheet, parse_sheet
from daybook.sources.workspace import Stage, resolve_output_folder

_HEADERS_FILE = "headers.json"
_VERSION_PATTERN = re.compile(r"edition-(\d{6})")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    path = folders.child(data_dir, _resolve_table_file(spark, data_dir, name))
    if path.endswith(".csv"):
        sheet_df = read_sheet(
            spark, path, name, _read_header_overrides(spark, data_dir, name)
        )
        return sheet_df.select(*SCHEMAS[name])
    return spark.read.schema(ddl(SCHEMAS[name])).parquet(path)


def require_columns(spark: SparkSession, data_dir: str, names: Iterable[str]) -> None:
    """Raise if a Parquet table is missing columns, which Spark would otherwise read as nulls.

    CSV exports are validated on every read.
    """
    for name in names:
        path = folders.child(data_dir, _resolve_table_file(spark, data_dir, name))
        if path.endswith(".parquet"):
            actual_columns = {
                column.lower() for column in spark.read.parquet(path).columns
            }
            if missing := [
                column for column in SCHEMAS[name] if column not in actual_columns
            ]:
                raise MissingColumnError(f"{path} lacks the columns {missing}")


def read_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> list[DataFrame]:
    """Read several input tables, returned in the given order. Exports are scanned concurrently."""
    return for_each(spark, lambda name: read_table(spark, data_dir, name), names)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
    job_folder: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Read one input table as a stream that picks up new files as they arrive.

    A separate streaming query first ingests CSV exports into a table under ``job_folder``, so a
    job must set that folder to resume after a restart. The query processes all available files
    before this returns or, given a trigger interval ``every``, stays active in ``spark.streams``.
    """
    file_name = _resolve_table_file(spark, data_dir, name)
    schema = ddl(SCHEMAS[name])
    # The file stream source rejects a single file path, but accepts a glob that matches one.
    path = source = folders.child(data_dir, "{" + file_name + "}")
    if file_name.endswith(".csv"):
        ingest_dir = folders.child(
            resolve_output_folder(spark, job_folder, "exports"), "loaded", name
        )
        path, checkpoint = (
            folders.child(ingest_dir, subdir) for subdir in ("rows", "checkpoint")
        )
        headers = _read_header_overrides(spark, data_dir, name)

        def ingest_batch(exports: ScannedExports, batch_id: int, _: Stage) -> None:
            if not exports.files.isEmpty():
                append_idempotent(
                    parse_sheet(exports, name, headers).select(*SCHEMAS[name]),
                    path,
                    batch_id,
                )

        init_table(spark, path, schema)
        ingest_query = watch_exports(
            spark, source, ingest_batch, checkpoint, every, files_per_batch
        )
        if not every:
            ingest_query.awaitTermination()
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return reader.schema(schema).parquet(path)


def write_table(df: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Write or overwrite a Parquet table in a data folder, and read it back."""
    path = folders.child(data_dir, f"{name}.parquet")
    folders.safe_overwrite_writer(df, path).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables_atomically(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    data_dir: str,
    check: Callable[[Mapping[str, DataFrame]], None] | None = None,
) -> list[DataFrame]:
    """Write related tables atomically, so that readers see either all of them or none.

    The tables go into a new version of the data folder, which becomes visible once committed.
    Before the commit, ``check`` is called with the written tables and may raise. Earlier versions
    are left for a retention job to remove. Returns the tables read back from storage.
    """
    names = folders.list_names(spark, data_dir)
    if conflicts := [name for name in names if name.rpartition(".")[0] in tables]:
        raise FileExistsError(
            f"{data_dir} holds {conflicts}, which would hide the new tables"
        )
    versions = [
        int(match[1]) for match in map(_VERSION_PATTERN.fullmatch, names) if match
    ]
    version_dir = folders.child(data_dir, f"edition-{max(versions, default=0) + 1:06}")
    written_dfs = for_each(
        spark, lambda name: write_table(tables[name], version_dir, name), tables
    )
    if check:
        check(dict(zip(tables, written_dfs)))
    folders.mark_committed(spark, version_dir)
    return written_dfs


def _resolve_table_file(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a table's relative path, at the top level or else in its latest committed version."""
    for file_name in (f"{name}.parquet", f"{name}.csv"):
        if folders.exists(spark, folders.child(data_dir, file_name)):
            return file_name
    for version_name in filter(
        _VERSION_PATTERN.fullmatch, reversed(folders.list_names(spark, data_dir))
    ):
        folder = folders.child(data_dir, version_name)
        file_name = f"{name}.parquet"
        if folders.is_committed(spark, folder) and file_name in folders.list_names(
            spark, folder
        ):
            return folders.child(version_name, file_name)
    raise FileNotFoundError(f"{data_dir} holds neither {name}.parquet nor {name}.csv")


def _read_header_overrides(
    spark: SparkSession, data_dir: str, name: str
) -> dict[str, str]:
    path = folders.child(data_dir, _HEADERS_FILE)
    if not folders.exists(spark, path):
        return {}
    return json.loads(folders.read_text(spark, path)).get(name, {})
