"""Tests for report output: rows, ordering, null handling, reruns and write failures."""

import logging
from decimal import Decimal

import pytest
from daybook.plans import annual, sql
from daybook.sources import folders, reports
from tests.support import (
    to_multiset,
    create_df,
    plans_run,
    read_report,
    run_sql,
    write_tables,
)


def compute_expected_report(data_dir, query, null_text=""):
    result = run_sql(data_dir, sql.prepend_dependencies(query))
    header = [column[0] for column in result.description]
    return header, [
        [null_text if c is None else str(c) for c in row] for row in result.fetchall()
    ]


def inject_write_failure(monkeypatch, path_suffix):
    write_tsv = reports.write_tsv

    def write_or_fail(df, path, null_text):
        if path.endswith(path_suffix):
            raise OSError("stopped by the test")
        write_tsv(df, path, null_text)

    monkeypatch.setattr(reports, "write_tsv", write_or_fail)


def test_pivoted_report_has_one_column_per_category(
    spark, tmp_path, awkward_dir, as_at_scale
):
    unpivoted_rows = annual.transactions_by_category(
        spark, awkward_dir, output_dir=tmp_path
    ).collect()
    header, lines = read_report(tmp_path / "transactions_by_category")
    categories = ["EVENTS", "Events", "Misc. items", "description", "uncategorised"]
    assert header == ["accounting_date", "description", "counterparty", *categories]
    for entry, line in zip(sorted(unpivoted_rows), lines, strict=True):
        amounts = [
            entry.amount if name == entry.category_column else None
            for name in categories
        ]
        assert line == [
            "" if value is None else str(value) for value in [*entry[2:5], *amounts]
        ]


@pytest.mark.parametrize("count", [0, 16_500])
def test_pivoted_report_supports_any_number_of_categories(spark, tmp_path, count):
    fields = {"entry_type": "income", "amount": "7", "incurred": "1/1/2016"}
    cash_book = [
        {"entry_id": n, "category": f"c{n:05}", **fields} for n in range(count)
    ]
    data_dir = write_tables(tmp_path / "in", {"cash_book": cash_book})
    annual.transactions_by_category(spark, data_dir, output_dir=tmp_path)

    tab_counts = []
    part_files = sorted((tmp_path / "transactions_by_category").glob("part-*"))
    for part_file in part_files:
        with part_file.open() as lines:
            assert next(lines).split()[3:] == [entry["category"] for entry in cash_book]
            tab_counts += [
                tuple(segment.count("\t") for segment in line.split("7.00"))
                for line in lines
            ]
    assert part_files and tab_counts == [(3 + n, count - 1 - n) for n in range(count)]


def test_failed_rerun_is_not_marked_complete(spark, tmp_path, monkeypatch):
    reports_by_name = {
        name: reports.Report(spark.range(3), "id") for name in ("first", "second")
    }
    manifest_df = reports.publish_reports(spark, reports_by_name, tmp_path)
    assert to_multiset(manifest_df) == to_multiset(
        [("first", 3, Decimal(3)), ("second", 3, Decimal(3))]
    )
    assert reports.is_complete(spark, tmp_path)
    inject_write_failure(monkeypatch, "second")
    with pytest.raises(OSError):
        reports.publish_reports(spark, reports_by_name, tmp_path)
    assert not reports.is_complete(spark, tmp_path)


def test_split_reports_scan_once_and_match_separate_writes(
    spark, tmp_path, monkeypatch
):
    names = ["b", "a=1 %", "empty"]
    rows = [
        (["b", "a=1 %", "other"][n % 3], -n, [None, 'a\t"\n'][n % 2])
        for n in range(3000)
    ]
    create_df(spark, "part string, n int, note string", rows).write.parquet(
        f"{tmp_path}/source"
    )
    df = spark.read.parquet(f"{tmp_path}/source")
    separate_reports = {
        n: reports.Report(df[df.part == n].drop("part"), "n", "NA") for n in names
    }
    expected = to_multiset(
        reports.publish_reports(spark, separate_reports, tmp_path / "singly")
    )

    output_dir = tmp_path / "split"
    split_report = reports.Report(df, "n", "NA", split_by="part")
    reports.publish_reports(
        spark, {"empty": reports.Report(df), "b": separate_reports["b"]}, output_dir
    )
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(folders, "move_parts", None)
        reports.publish_reports(spark, dict.fromkeys(names, split_report), output_dir)
    assert not reports.is_complete(spark, output_dir) and not folders.is_committed(
        spark, output_dir / "b"
    )

    with plans_run(spark) as plans:
        assert (
            to_multiset(
                reports.publish_reports(
                    spark, dict.fromkeys(names, split_report), output_dir
                )
            )
            == expected
        )
    assert sum("/source" in plan for plan in plans) == 1
    assert all(
        read_report(output_dir / name) == read_report(tmp_path / "singly" / name)
        for name in names
    )
    assert sorted(path.name for path in output_dir.iterdir()) == sorted(
        [*names, "manifest.parquet"]
    )
