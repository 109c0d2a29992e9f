"""Exactly-once ingestion of CSV exports from a landing folder.

The stream contains only the paths of new files. Each micro-batch of files is then read with the
batch CSV scanner, so streaming and batch jobs parse cells identically and both split large files
across tasks.
"""

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from daybook.sources import folders
from daybook.sources.exports import ScannedExports, scan_exports
from daybook.sources.workspace import Stage, staging

FILES_PER_BATCH = 10_000

_GLOB_METACHARACTER = re.compile(r"[][{}*?\\]")


def watch_exports(
    spark: SparkSession,
    path: str,
    on_batch: Callable[[ScannedExports, int, Stage], None],
    checkpoint: str,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Call ``on_batch`` with each micro-batch, its 1-based number and a staging function.

    After a restart, the last batch may be replayed with the same number and files. ``interval`` is
    a trigger interval such as ``"1 minute"``. If omitted, the stream stops once it has caught up.
    """

    def process_batch(files: DataFrame, batch_id: int) -> None:
        # At most files_per_batch paths are collected to the driver.
        if paths := [
            _GLOB_METACHARACTER.sub(r"\\\g<0>", row.path) for row in files.collect()
        ]:
            with staging(spark) as stage:
                on_batch(scan_exports(spark, paths, stage), batch_id + 1, stage)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        .load(str(path), maxFilesPerTrigger=files_per_batch)
        .select("path")
        .writeStream.foreachBatch(process_batch)
        .trigger(**trigger)
        .start(checkpointLocation=checkpoint)
    )


def append_idempotent(df: DataFrame, table_path: str, batch_number: int) -> None:
    """Append a batch to a plain Parquet table, unless it has already been appended.

    Rows are written to a hidden staging folder, and the files are then moved into the table. A
    retry finds the committed attempt and moves only its remaining files. Published files are
    immutable, so the table can be used as a streaming source.
    """
    spark = df.sparkSession
    batch_dir = folders.child(table_path, "_deliveries", f"{batch_number:08}")
    attempts = [
        folders.child(batch_dir, name) for name in folders.list_names(spark, batch_dir)
    ]
    committed_dir = next(
        (path for path in attempts if folders.is_committed(spark, path)), None
    )
    if committed_dir is None:
        committed_dir = folders.child(batch_dir, uuid.uuid4().hex)
        df.write.options(**folders.SUCCESS_MARKER_OPTIONS).parquet(committed_dir)
    folders.move_parts(spark, committed_dir, table_path)


def init_table(spark: SparkSession, table_path: str, schema: str) -> None:
    """Create an empty table for ``append_idempotent`` so it is readable before the first batch."""
    append_idempotent(spark.read.schema(schema).parquet(), table_path, 0)
