"""Write named reports to a directory, with a manifest of row counts and control totals."""

import json
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if, from_json, inline, lit

from daybook.concurrency import for_each
from daybook.functions.money import TOTAL, total, total_where
from daybook.operators.totals import get_pivot_values
from daybook.sources import folders
from daybook.sources.delimited import (
    write_partitioned_tsv,
    write_pivoted_tsv,
    write_tsv,
)

_MANIFEST = "manifest.parquet"
_MANIFEST_SCHEMA = f"report string, row_count bigint, control_total {TOTAL}"


@dataclass(frozen=True, eq=False)
class Report:
    """A report's rows, in output order, and its write options.

    ``control`` names the money column summed for the control total. With ``spread_by``, that
    amount is pivoted into one column per value of the named column. A report with ``split_by``
    may be registered under several names, each of which gets the rows whose ``split_by`` value
    equals that name. All of these partitions are written in one pass.
    """

    rows: DataFrame
    control: str | None = None
    null_text: str = ""
    spread_by: str | None = None
    split_by: str | None = None


Reports = Mapping[str, Report]


def write_reports(spark: SparkSession, reports: Reports, directory: str) -> list[dict]:
    """Write each report as TSV under its name, overwriting any existing output.

    Returns each ``report`` with its ``row_count`` and ``control_total``, which are collected as
    observed metrics during the write.
    """
    names_by_report = defaultdict(list)
    for name, report in reports.items():
        names_by_report[report].append(name)

    def write_report(report: Report) -> list[dict]:
        if report.split_by:
            return _write_partitioned_report(report, names_by_report[report], directory)
        return [
            _write_single_report(report, name, directory)
            for name in names_by_report[report]
        ]

    return [
        entry
        for entries in for_each(spark, write_report, names_by_report)
        for entry in entries
    ]


def publish_reports(spark: SparkSession, reports: Reports, directory: str) -> DataFrame:
    """Write all reports for a run, then write and return their manifest.

    Any existing manifest is emptied before the first report is written, so the output of an
    interrupted run is never treated as complete.
    """
    return publish_parts(spark, [lambda: reports], directory)


def publish_parts(
    spark: SparkSession, parts: Iterable[Callable[[], Reports]], directory: str
) -> DataFrame:
    """Like ``publish_reports``, but take functions that build reports and run them concurrently."""
    if folders.exists(spark, folders.child(directory, _MANIFEST)):
        _write_manifest(spark, [], directory)
    part_entries = for_each(
        spark, lambda part: write_reports(spark, part(), directory), parts
    )
    _write_manifest(
        spark, [entry for entries in part_entries for entry in entries], directory
    )
    return read_manifest(spark, directory)


def read_manifest(spark: SparkSession, directory: str) -> DataFrame:
    """Read the row count and control total of each report in a published directory."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(
        folders.child(directory, _MANIFEST)
    )


def is_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether the last run that published to this directory wrote all its reports."""
    committed = folders.is_committed(spark, folders.child(directory, _MANIFEST))
    return committed and not read_manifest(spark, directory).isEmpty()


def _write_single_report(report: Report, name: str, directory: str) -> dict:
    observation = Observation()
    path = folders.child(directory, name)
    control_total = total(report.control or lit(0)).alias("control_total")
    observed_df = report.rows.observe(
        observation, count("*").alias("row_count"), control_total
    )
    if report.spread_by:
        pivot_values = get_pivot_values(report.rows, report.spread_by)
        write_pivoted_tsv(
            observed_df, path, report.spread_by, report.control, pivot_values
        )
    else:
        write_tsv(observed_df, path, report.null_text)
    return {"report": name, **observation.get}


def _write_partitioned_report(
    report: Report, names: list[str], directory: str
) -> list[dict]:
    metric_exprs, observation = [], Observation()
    for index, name in enumerate(names):
        in_partition = col(report.split_by) == name
        metric_exprs.append(count_if(in_partition).alias(f"rows_{index}"))
        metric_exprs.append(
            total_where(in_partition, report.control or lit(0)).alias(f"total_{index}")
        )
    observed_df = report.rows.observe(observation, *metric_exprs)
    write_partitioned_tsv(
        observed_df, directory, report.split_by, names, report.null_text
    )
    metrics = observation.get
    return [
        {
            "report": name,
            "row_count": metrics[f"rows_{i}"],
            "control_total": metrics[f"total_{i}"],
        }
        for i, name in enumerate(names)
    ]


def _write_manifest(spark: SparkSession, lines: list[dict], directory: str) -> None:
    manifest_json = lit(json.dumps(lines, default=str))
    rows = inline(from_json(manifest_json, f"array<struct<{_MANIFEST_SCHEMA}>>"))
    path = folders.child(directory, _MANIFEST)
    folders.safe_overwrite_writer(
        spark.range(1, numPartitions=1).select(rows), path
    ).parquet(path)
