"""Tests that exports written by Python's CSV writer round-trip when read across many splits.

All data here is synthetic, and some files are intentionally malformed.
"""

import gzip
import random
from collections import Counter

import pytest
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from daybook.operators.ordering import count_preceding_in_partition
from daybook.sources import exports as export_module
from daybook.sources import folders
from daybook.sources.exports import cell, scan_exports
from daybook.sources.sheets import (
    MalformedExportError,
    MissingColumnError,
    read_numbered_sheet,
    read_sheet,
)
from tests.support import (
    to_csv_bytes,
    to_multiset,
    get_executed_plan,
    plans_run,
    settings,
)

CSV_FUZZ_TOKENS = [
    "a",
    "é",
    " ",
    ",",
    '"',
    '""',
    "\n",
    "\r",
    "\r\n",
    "\\",
    "\t",
    "#",
    "\x00",
    "￿",
    "🎉",
]
BILL_COLUMNS = ["member_id", "payment"]


def override_split_size(spark, split_bytes):
    conf = {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.files.openCostInBytes": "1",
    }
    return settings(spark, conf)


def generate_random_rows(rng, row_count, column_count):
    def generate_cell():
        return "".join(rng.choices(CSV_FUZZ_TOKENS, k=rng.choice([0, 1, 1, 3, 12])))

    return [[generate_cell() for _ in range(column_count)] for _ in range(row_count)]


@pytest.mark.parametrize("whole_stage", ["true", "false"])
def test_counts_preceding_flags_within_each_partition(spark, whole_stage):
    df = spark.range(40, numPartitions=2).withColumn(
        "serial", monotonically_increasing_id()
    )
    count_cols = [
        count_preceding_in_partition(col("id") % step == 0, "serial")
        for step in (3, 3, 7)
    ]
    with settings(spark, {"spark.sql.codegen.wholeStage": whole_stage}):
        actual = df.select("id", *count_cols).filter("id % 2 = 1").collect()
    assert actual == [
        (
            n,
            *[
                sum(preceding_id % step == 0 for preceding_id in range(n // 20 * 20, n))
                for step in (3, 3, 7)
            ],
        )
        for n in range(1, 40, 2)
    ]


@pytest.mark.parametrize("split_bytes", [331, 1 << 20])
def test_cells_and_row_positions_are_independent_of_split_size(
    spark, tmp_path, split_bytes, as_at_scale
):
    rng = random.Random(split_bytes)
    expected = []
    headers = {}
    for file_index, line_endings in enumerate(
        [["\n"], ["\r\n"], ["\r"], ["\n", "\r\n\r\n", "\r", "\n\n"]] * 2
    ):
        file_name, rows = f"{file_index}.csv", generate_random_rows(rng, 60, 3)
        rows[20][1] = "a cell that fills whole splits,\nwith,no,quotes\n\n" * 20
        headers[file_name] = (
            ["one", "line\r\nbreak", 'say "two"'] if file_index % 2 else ["a", "b", "c"]
        )
        content = to_csv_bytes([headers[file_name], *rows], line_endings)
        content = (
            b"\xef\xbb\xbf" + content.rstrip(b"\r\n")
            if file_index > 3
            else b"\n" + content
        )
        (tmp_path / file_name).write_bytes(content)
        expected += [
            (file_name, n, True, *[c or None for c in row])
            for n, row in enumerate(rows, 1)
        ]
    (tmp_path / "empty.csv").touch()
    (tmp_path / "blank.csv").write_text("\n\n")

    with override_split_size(spark, split_bytes):
        exports = scan_exports(spark, [tmp_path])
    files_df = exports.files.select("file_name", "header", "n_rows", "quotes_close")
    assert to_multiset(files_df) == to_multiset(
        (file_name, header, 60, True) for file_name, header in headers.items()
    )
    cell_cols = [cell(lit(index)) for index in range(3)]
    rows = exports.rows(exports.files).select(
        "file_name", "position", "is_sound", *cell_cols
    )
    assert to_multiset(rows) == to_multiset(expected)


def test_large_file_is_parsed_in_parallel_without_shuffle(spark, tmp_path):
    rows = [
        [f"m{n}", "two\r\nlines" if n % 100 == 0 else f"£{n},000"]
        for n in range(1, 20_001)
    ]
    (tmp_path / "bills.csv").write_bytes(to_csv_bytes([BILL_COLUMNS, *rows], ["\r\n"]))
    with override_split_size(spark, 50_000):
        sheet_df = read_numbered_sheet(spark, tmp_path / "bills.csv", "previous_bills")
        result_df = sheet_df.select("row_no", *BILL_COLUMNS, spark_partition_id())
        assert "Exchange hash" not in get_executed_plan(result_df)
    assert sorted(row[:3] for row in result_df.collect()) == [
        (n, *r) for n, r in enumerate(rows, 1)
    ]
    assert max(Counter(row[3] for row in result_df.collect()).values()) < len(rows) / 5


@pytest.mark.parametrize("too_many_splits", [False, True])
def test_joining_lines_to_splits_avoids_sort_merge_join(
    spark, tmp_path, monkeypatch, as_at_scale, too_many_splits
):
    if too_many_splits:
        monkeypatch.setattr(export_module, "BROADCAST_SPLITS", 3)
    rows = [
        [f"m{n % 300}", "two\r\nlines" if n % 50 == 0 else "£1,000"] for n in range(600)
    ]
    (tmp_path / "bills.csv").write_bytes(to_csv_bytes([BILL_COLUMNS, *rows]))
    with override_split_size(spark, 1_000), plans_run(spark) as plans:
        sheet_df = read_sheet(spark, tmp_path, "previous_bills")
        assert to_multiset(sheet_df) == to_multiset(rows)
    line_join_plans = [plan for plan in plans if "parity#" in plan and "Join" in plan]
    assert ["SortMergeJoin" in plan for plan in line_join_plans] == [False, False]
    assert ("Exchange hash" in get_executed_plan(sheet_df)) == too_many_splits


def test_headers_of_many_files_are_matched_on_the_executors(
    spark, tmp_path, monkeypatch
):
    for file_index in range(120):
        header = ["CRSID", "Note", "payment"]
        row = [f"m{file_index}", "n", str(file_index)]
        step = -1 if file_index % 2 else 1
        (tmp_path / f"{file_index:03}.csv").write_bytes(
            to_csv_bytes([header[::step], row[::step]])
        )
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress(to_csv_bytes([BILL_COLUMNS, ["z", "a\nb"]]))
    )
    with monkeypatch.context() as patch:
        patch.delattr(folders, "locate")
        sheet_df = read_sheet(spark, tmp_path, "previous_bills")
    assert sheet_df.columns == ["member_id", "Note", "payment"]
    assert to_multiset(sheet_df) == to_multiset(
        [*[(f"m{n}", "n", str(n)) for n in range(120)], ("z", None, "a\nb")]
    )

    (tmp_path / "077.csv").write_bytes(to_csv_bytes([["crsid", "Sum"]]))
    with pytest.raises(
        MissingColumnError, match=r"077.csv lacks the headers \['Payment'\]"
    ):
        read_sheet(spark, tmp_path, "previous_bills")


def test_malformed_rows_are_flagged_or_rejected(spark, tmp_path):
    lines = [
        "a,b",
        "too few",
        "1,2,3",
        '"x"y,z',
        'p,q,"x"y',
        '5" nail,x\n6" nail,y',
        'say "hi",ok',
    ]
    (tmp_path / "a.csv").write_text("\n".join(["member_id,payment", *lines]))
    exports = scan_exports(spark, [tmp_path])
    valid_df = (
        exports.rows(exports.files)
        .filter("is_sound")
        .select(cell(lit(0)), cell(lit(1)))
    )
    assert to_multiset(valid_df) == to_multiset([("a", "b"), ('say "hi"', "ok")])

    (tmp_path / "a.csv").write_text("deposit_id,description\n1,a\nx,b\n")
    with pytest.raises(Exception, match="Row 2 of .*a.csv"):
        read_sheet(spark, tmp_path, "deposits").count()


@pytest.mark.parametrize("last_line", ["z,z", 'z",z'])
def test_rejects_unterminated_or_oversized_quoted_field(
    spark, tmp_path, monkeypatch, last_line
):
    monkeypatch.setattr(export_module, "LONGEST_RECORD", 1000)
    (tmp_path / "a.csv").write_text(
        'member_id,payment\na,"1\n' + "b,2\n" * 1000 + last_line
    )
    with override_split_size(spark, 900), pytest.raises(
        MalformedExportError, match="a.csv"
    ):
        read_sheet(spark, tmp_path, "previous_bills")
