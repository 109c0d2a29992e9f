"""Parallel parsing of multiline CSV files with headers, splitting large files across tasks.

A quoted cell can contain line breaks, so Spark's CSV reader assigns each such file to one task.
This module reads files as plain text, which is splittable. A line starts inside a quoted cell if an
odd number of quotes precedes it in the file. Each split counts its quotes, and counts its records
for both starting states: inside and outside quotes. Prefix sums over those counts, one row per
split, then map each line to its record. As long as the split metadata is small enough to broadcast,
only multiline records are shuffled.

Records can end in LF, CRLF or CR, and line breaks inside cells are preserved. A file is limited
to one task only if it uses a non-splittable compression codec or contains no LF.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    get,
    instr,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    octet_length,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    url_decode,
    when,
    xxhash64,
)

from daybook.operators.cleaning import add_pushdown_barrier
from daybook.operators.ordering import count_preceding_in_partition
from daybook.sources.workspace import Stage, store

# A quote that is not closed within this many bytes is treated as unterminated.
LONGEST_RECORD = 1 << 30

# Maximum number of split metadata rows to broadcast, regardless of the session's threshold.
BROADCAST_SPLITS = 100_000

# Spreadsheets double a quote to escape it.
_CELL_PATTERN = r'(?:"[^"]*+")++|(?!")[^,\r\n]*+'
_LINE_PATTERN = r"[^\r]*\r\n?|[^\r]+"


@dataclass(frozen=True)
class ScannedExports:
    """The result of scanning a set of CSV files.

    ``files`` has one row per non-blank file, with columns ``file`` (the path), ``file_name``,
    ``header``, ``n_rows`` (the data row count) and ``quotes_close`` (whether quotes are balanced).
    """

    files: DataFrame
    _lines: DataFrame
    _splits: DataFrame
    _assembled: DataFrame
    _stage: Stage
    _join_hint: str

    def rows(self, files: DataFrame) -> DataFrame:
        """Return the data rows of the given subset of ``files``, joined to its per-file columns.

        Each row has its 1-based ``position`` in the file and its ``cells``. ``is_sound`` is true if
        the row is well-formed and has one cell per header column. Blank lines are skipped.
        """
        files = files.withColumn("width", size("header")).drop("header")
        # Join file columns to records by split, so that a large file does not become a hot key.
        splits = self._stage(self._splits.drop("quotes_close").join(files, "file"))
        splits = splits.hint(self._join_hint)
        single_line = _with_record_positions(self._lines, splits).filter("is_record")
        multiline = self._assembled.drop("file").join(splits, "split")
        columns = [*files.columns, "position", "text"]
        records = (
            single_line.select(*columns)
            .union(multiline.select(*columns))
            .filter("position > 0")
        )
        rows = add_pushdown_barrier(_cut(records), "cells")
        is_valid = array_size("cells").eqNullSafe(col("width"))
        return rows.withColumn("is_sound", is_valid).drop("width")


def scan_exports(
    spark: SparkSession, paths: Sequence[str], stage: Stage = store
) -> ScannedExports:
    """Scan files, folders or globs once on the executors, materialising results with ``stage``."""
    lines = stage(_read_lines_with_counts(spark, paths))
    splits = stage(_compute_split_offsets(lines))
    # Both hash joins stream the lines. A sort-merge join would buffer all of a task's lines.
    join_hint = "broadcast" if splits.count() <= BROADCAST_SPLITS else "shuffle_hash"
    fragments = _with_record_positions(lines, splits.hint(join_hint)).filter(
        when(col("is_record"), col("position") == 0).otherwise(col("quotes_close"))
    )
    sorted_lines = sort_array(collect_list(struct("offset", "serial", "text")))["text"]
    assembled = stage(
        fragments.groupBy("file", "position").agg(
            F.min("split").alias("split"), array_join(sorted_lines, "").alias("text")
        )
    )
    headers = _cut(assembled.filter("position = 0")).select(
        "file", col("cells").alias("header")
    )
    file_name = replace(substring_index("file", "/", -1), lit("+"), lit("%2B"))
    files = (
        splits.groupBy("file", url_decode(file_name).alias("file_name"), "quotes_close")
        .agg((F.sum("records") - 1).alias("n_rows"))
        .filter("n_rows >= 0")
        .join(headers, "file", "left")
    )
    return ScannedExports(files, lines, splits, assembled, stage, join_hint)


def cell(place: Column) -> Column:
    """Return the cell at 0-based index ``place``, or null if it is empty or out of range."""
    return nullif(get("cells", place), lit(""))


def _read_lines_with_counts(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read each line with its terminator and running counts of preceding lines in its partition.

    ``toggles_before`` counts preceding lines with an odd number of quotes. Whether a line starts
    inside quotes is not yet known, but it is the same for all lines with the same split and
    ``parity``. Candidate record starts are therefore counted for both parities.
    """
    value, text = col("value"), col("text")
    terminated = concat(value, lit("\n"))
    has_bare_cr = value.contains("\r") & (instr(value, "\r") < length(value))
    cr_split_lines = when(
        has_bare_cr, regexp_extract_all(terminated, lit(_LINE_PATTERN), 0)
    )
    n_quotes = octet_length(text) - octet_length(replace(text, lit('"')))
    return (
        spark.read.text([str(path) for path in paths], lineSep="\n")
        .select(
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("offset"),
            xxhash64("_metadata.file_path", "_metadata.file_block_start").alias(
                "split"
            ),
            explode(cr_split_lines.otherwise(array(terminated))).alias("text"),
        )
        .withColumns(
            {"toggles": n_quotes % 2 == 1, "is_blank": text.isin("\n", "\r\n", "\r")}
        )
        .withColumn("serial", monotonically_increasing_id())
        .withColumn(
            "toggles_before", count_preceding_in_partition(col("toggles"), "serial")
        )
        .withColumn("parity", col("toggles_before") % 2)
        .withColumns(
            {
                f"before_{p}": count_preceding_in_partition(
                    _is_record_start(p), "serial"
                )
                for p in (0, 1)
            }
        )
    )


def _is_record_start(parity: Column | int) -> Column:
    """Return whether a line starts a record, given the parity of lines starting outside quotes."""
    return (col("parity") == parity) & ~col("is_blank")


def _count_for_unquoted_parity(count: str) -> Column:
    return when(col("outside") == 0, col(f"{count}_0")).otherwise(col(f"{count}_1"))


def _compute_split_offsets(lines: DataFrame) -> DataFrame:
    """Compute each split's unquoted parity (``outside``) and record count (``records``).

    ``shift`` converts a count of preceding records in the partition to a position in the file.
    """
    counts = lines.groupBy("split", "file", "offset").agg(
        count_if("toggles").alias("toggles"),
        *[
            count_if(_is_record_start(parity)).alias(f"records_{parity}")
            for parity in (0, 1)
        ],
        *[
            F.min(name).alias(name)
            for name in ("toggles_before", "before_0", "before_1")
        ],
    )
    file_window = Window.partitionBy("file")
    running_window = file_window.orderBy("offset")

    def sum_prior_splits(count: str) -> Column:
        return F.sum(count).over(running_window) - col(count)

    last_start_offset = F.max(when(col("records") > 0, col("offset"))).over(
        running_window
    )
    span_bytes = col("offset") - coalesce(last_start_offset, "offset")
    quotes_balanced = F.sum("toggles").over(file_window) % 2 == 0
    return (
        counts.withColumn(
            "outside", (col("toggles_before") + sum_prior_splits("toggles")) % 2
        )
        .withColumn("records", _count_for_unquoted_parity("records"))
        .withColumn("earlier", sum_prior_splits("records"))
        .withColumns(
            {
                "shift": col("earlier") - _count_for_unquoted_parity("before"),
                "stretch": span_bytes,
            }
        )
        .withColumn(
            "quotes_close",
            quotes_balanced & (F.max("stretch").over(file_window) <= LONGEST_RECORD),
        )
        .select(
            "split", "file", "offset", "outside", "records", "shift", "quotes_close"
        )
    )


def _with_record_positions(lines: DataFrame, splits: DataFrame) -> DataFrame:
    """Add each line's record ``position`` and an ``is_record`` flag for single-line records."""
    is_continuation = col("parity") != col("outside")
    position = (
        _count_for_unquoted_parity("before")
        + col("shift")
        - is_continuation.cast("int")
    )
    return (
        lines.drop("file", "offset")
        .join(splits, "split")
        .filter(is_continuation | ~col("is_blank"))
        .withColumns(
            {"position": position, "is_record": ~is_continuation & ~col("toggles")}
        )
    )


def _cut(records: DataFrame) -> DataFrame:
    """Replace each record's ``text`` with a parsed ``cells`` array, or null if it is malformed."""
    text = col("text")
    n_bytes = octet_length(text) - 1 - text.endswith("\r\n").cast("int")
    stripped_text = text.cast("binary").substr(lit(1), n_bytes).cast("string")

    def unquote(raw: Column) -> Column:
        unescaped = replace(raw.substr(lit(2), length(raw) - 2), lit('""'), lit('"'))
        return when(raw.startswith('"'), unescaped).otherwise(raw)

    terminated = concat(text, lit(","))
    parsed = transform(
        regexp_extract_all(terminated, lit(f"({_CELL_PATTERN}),"), 1), unquote
    )
    is_well_formed = terminated.rlike(rf"\A(?:(?:{_CELL_PATTERN}),)++\z")
    cells = when(~text.contains('"'), split(text, ",")).when(is_well_formed, parsed)
    return (
        records.withColumn("text", stripped_text)
        .withColumn("cells", cells)
        .drop("text")
    )
