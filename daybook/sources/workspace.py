"""Durable storage for intermediate results, so that they survive executor loss.

Everything is written under the shared folder configured in ``spark.checkpoint.dir``.
"""

import logging
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from daybook.sources import folders

log = logging.getLogger(__name__)

# A function that materialises a DataFrame and returns the stored result.
Stage = Callable[[DataFrame], DataFrame]


def get_shared_folder(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``, or where that is unset, a folder in its warehouse."""
    context = spark.sparkContext
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or context.getCheckpointDir()
        or folders.child(spark.conf.get("spark.sql.warehouse.dir"), "_daybook")
    )
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


def new_folder_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder."""
    return folders.child(get_shared_folder(spark), f"{purpose}-{uuid.uuid4().hex}")


def resolve_output_folder(
    spark: SparkSession, output_folder: str | None, purpose: str
) -> str:
    """Return ``output_folder`` if given, or else a unique path in the shared folder."""
    folder = str(output_folder) if output_folder else new_folder_path(spark, purpose)
    log.info("Writing %s to %s", purpose, folder)
    return folder


def freeze(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame, preserving its partitioning and row order."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def store(df: DataFrame) -> DataFrame:
    """Materialise the DataFrame as Parquet in the shared folder.

    Unlike a checkpoint, this supports column pruning and gives Spark accurate size statistics
    for join planning.
    """
    return _materialise(df, new_folder_path(df.sparkSession, "table"))


@contextmanager
def staging(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function like ``store`` whose tables are deleted when the ``with`` block exits."""
    with scratch_folder(spark, get_shared_folder(spark), "staging") as folder:
        yield lambda df: _materialise(df, folders.child(folder, uuid.uuid4().hex))


@contextmanager
def scratch_folder(spark: SparkSession, parent: str, purpose: str) -> Iterator[str]:
    """Create a uniquely named temporary folder under ``parent``, and delete it on exit."""
    folder = folders.child(parent, f"{purpose}-{uuid.uuid4().hex}")
    fs, hadoop_path = folders.locate(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


def _materialise(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
