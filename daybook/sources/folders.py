"""File and folder utilities for any Hadoop-compatible file system accessible to the cluster."""

import posixpath
from contextlib import closing

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Write option that makes Spark create the _SUCCESS marker checked by ``is_committed``.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

# Matches everything a Spark job writes to its output folder: part files, markers and checksums.
_JOB_OUTPUT_GLOB = "{part-*,_*,.*.crc}"


def child(folder: str, *names: str) -> str:
    """Join path components onto a folder path or URI."""
    return posixpath.join(str(folder), *names)


def locate(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if it does not exist."""
    fs, hadoop_path = locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_size_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files in a folder."""
    fs, hadoop_path = locate(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file, such as a config file, into a string."""
    fs, hadoop_path = locate(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode("utf-8-sig")


def is_same_path(spark: SparkSession, one: str, other: str) -> bool:
    """Return whether two paths resolve to the same fully qualified path."""
    resolved = [locate(spark, path) for path in (one, other)]
    return (
        len({fs.makeQualified(hadoop_path).toString() for fs, hadoop_path in resolved})
        == 1
    )


def move_parts(spark: SparkSession, source: str, target: str) -> None:
    """Move part files from ``source`` to ``target``, keeping their names."""
    fs, folder = locate(spark, target)
    fs.mkdirs(folder)
    for status in fs.listStatus(locate(spark, source)[1]):
        file = status.getPath()
        name = status.getPath().getName()
        if name.startswith("part-") and not fs.rename(file, folder.suffix(f"/{name}")):
            raise OSError(f"{name} could not be moved from {source} to {target}")


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has a ``_SUCCESS`` marker, indicating a completed write."""
    return exists(spark, child(folder, "_SUCCESS"))


def mark_committed(spark: SparkSession, folder: str) -> None:
    """Create the ``_SUCCESS`` marker checked by ``is_committed``."""
    fs, marker = locate(spark, child(folder, "_SUCCESS"))
    fs.create(marker).close()


def safe_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer, raising if the path holds anything but Spark job output."""
    fs, hadoop_path = locate(df.sparkSession, path)
    if fs.exists(hadoop_path):
        job_output = fs.globStatus(hadoop_path.suffix(f"/{_JOB_OUTPUT_GLOB}"))
        if len(fs.listStatus(hadoop_path)) > len(job_output):
            raise FileExistsError(
                f"{path} is not the output of an earlier run, so it stays"
            )
    return df.write.mode("overwrite").options(**SUCCESS_MARKER_OPTIONS)
