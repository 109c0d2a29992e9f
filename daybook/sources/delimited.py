"""Writers for TSV and CSV output with a header row.

The output is a folder of part files, each with a header. Reading the parts in file name order
preserves the DataFrame's row order. Quoting is spreadsheet-compatible, so delimiters, quotes,
line breaks and leading or trailing whitespace all round-trip unchanged.
"""

import csv
import io
import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat_ws,
    explode,
    from_json,
    lit,
    monotonically_increasing_id,
    repeat,
    struct,
    to_csv,
    when,
)

from daybook.concurrency import for_each
from daybook.operators.ordering import ROWS_PER_PARTITION
from daybook.sources import folders
from daybook.sources.folders import safe_overwrite_writer
from daybook.sources.workspace import scratch_folder

_LOSSLESS_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def write_tsv(df: DataFrame, path: str, null_text: str = "") -> None:
    """Write or overwrite a TSV report, using ``null_text`` for nulls."""
    _write_delimited(
        df, str(path), {**_LOSSLESS_CSV_OPTIONS, "sep": "\t", "nullValue": null_text}
    )


def write_csv(df: DataFrame, path: str, null_text: str = "") -> None:
    """Write or overwrite a CSV report, using ``null_text`` for nulls."""
    _write_delimited(
        df, str(path), {**_LOSSLESS_CSV_OPTIONS, "sep": ",", "nullValue": null_text}
    )


def write_partitioned_tsv(
    df: DataFrame, directory: str, key: str, names: Sequence[str], null_text: str = ""
) -> None:
    """Write or overwrite one report per name, containing the rows whose ``key`` equals that name.

    The input is read once, by a partitioned write whose files are then moved to the report folders.
    Row order is preserved within each report, and empty reports still get a header.
    """
    spark = df.sparkSession
    options = {**_LOSSLESS_CSV_OPTIONS, "sep": "\t", "nullValue": null_text}
    indexed_df = df.filter(col(key).isin(*names)).withColumns(
        {
            key: array_position(lit(names), df[key]),
            "_serial": monotonically_increasing_id(),
        }
    )
    # The writer would sort by the partition key alone, and that sort is not stable.
    sorted_df = indexed_df.sortWithinPartitions(key, "_serial").drop("_serial")
    empty_df = spark.read.schema(df.drop(key).schema).parquet()
    no_marker_options = dict.fromkeys(folders.SUCCESS_MARKER_OPTIONS, "false")

    with scratch_folder(spark, directory, "_writing") as tmp_dir:
        sorted_df.write.mode("append").partitionBy(key).options(
            header="true", **options
        ).csv(tmp_dir)

        def publish_report(name: str) -> None:
            partition_dir = folders.child(tmp_dir, f"{key}={names.index(name) + 1}")
            report_dir = folders.child(directory, name)
            has_rows = folders.exists(spark, partition_dir)
            if folders.exists(spark, report_dir) or not has_rows:
                _write_delimited(empty_df, report_dir, options | no_marker_options)
            if has_rows:
                folders.move_parts(spark, partition_dir, report_dir)
            folders.mark_committed(spark, report_dir)

        for_each(spark, publish_report, names)


def write_pivoted_tsv(
    df: DataFrame, path: str, key: str, value: str, headers: Sequence[str]
) -> None:
    """Write or overwrite a pivoted report, with each row's value in the column named by its key.

    ``headers`` must include every key and can be of any length. Each line is built by padding the
    value with empty cells according to its key's position.
    """
    options = {**_LOSSLESS_CSV_OPTIONS, "sep": "\t", "nullValue": ""}
    index_columns = [name for name in df.columns if name not in (key, value)]
    position = array_position(
        from_json(lit(json.dumps(headers)), "array<string>"), df[key]
    )
    line = concat_ws(
        "",
        to_csv(struct(*index_columns), options),
        repeat(lit("\t"), position.cast("int")),
        col(value).cast("string"),
        repeat(lit("\t"), len(headers) - position.cast("int")),
    )
    _write_lines(df, line, [*index_columns, *headers], str(path), "\t")


def _write_delimited(df: DataFrame, path: str, options: dict[str, str]) -> None:
    if len({name.lower() for name in df.columns}) == len(df.columns):
        safe_overwrite_writer(df, path).options(header="true", **options).csv(path)
    else:
        # Spark's CSV writer rejects column names that differ only in case.
        renamed_df = df.toDF(*[f"c{position}" for position in range(len(df.columns))])
        _write_lines(
            renamed_df, to_csv(struct("*"), options), df.columns, path, options["sep"]
        )


def _write_lines(
    df: DataFrame, line: Column, headers: Sequence[str], path: str, separator: str
) -> None:
    """Write a line for each row, with the header before the first line of each partition."""
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=separator).writerow(headers)
    header = lit(buffer.getvalue().removesuffix("\r\n"))
    is_partition_start = monotonically_increasing_id() % ROWS_PER_PARTITION == 0
    lines = df.select(explode(array(when(is_partition_start, header), line))).dropna()
    # Add a header-only part file so that an empty report still has a header.
    header_df = df.sparkSession.range(1, numPartitions=1).select(header)
    safe_overwrite_writer(lines.union(header_df), path).option(
        "maxRecordsPerFile", 0
    ).text(path)
