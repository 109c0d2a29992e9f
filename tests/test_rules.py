"""Tests that job schemas and rows match results derived by hand from the business rules."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from daybook.plans import audit, books, upkeep
from daybook.sources import tables
from daybook.sources.schemas import SCHEMAS
from tests.rule_cases import UNRECONCILED_CASE, cells
from tests.support import to_multiset, read_report, write_tables

TYPE_PARSERS = {
    "bigint": int,
    "boolean": "true".__eq__,
    "date": date.fromisoformat,
    "decimal": Decimal,
    "double": float,
    "int": int,
    "string": str,
    "timestamp_ntz": datetime.fromisoformat,
}


def parse_row(row, dtypes):
    parsers = [TYPE_PARSERS[dtype.partition("(")[0]] for dtype in dtypes]
    return [value and parse(value) for value, parse in zip(row, parsers, strict=True)]


def write_case_tables(path, case):
    def parse_table(name):
        header, *lines = cells(case.tables[name])
        return [
            dict(zip(header, parse_row(line, map(SCHEMAS[name].get, header))))
            for line in lines
        ]

    return write_tables(path, {name: parse_table(name) for name in case.tables})


def test_tables_are_updated_atomically(spark, tmp_path, awkward_dir, monkeypatch):
    data_dir = write_case_tables(tmp_path / "in", UNRECONCILED_CASE)
    output_dir = tmp_path / "out"
    upkeep.books_update_run(spark, data_dir, output_dir)
    assert [line[0] for line in read_report(output_dir / "unpaid_entries")[1]] == ["2"]
    assert read_report(output_dir / "unlinked_lines")[1] == []

    def write_cash_book_or_fail(df, folder, name, write_table=tables.write_table):
        if name != "cash_book":
            raise OSError("stopped by the test")
        return write_table(df, folder, name)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(tables, "write_table", write_cash_book_or_fail)
        upkeep.books_update_run(spark, awkward_dir, output_dir)
    assert to_multiset(books.bank_id_totals(spark, output_dir)) == to_multiset(
        [(41, 9, 9), (42, 5, 5)]
    )

    ledger_df = upkeep.books_update_run(spark, awkward_dir, output_dir)
    assert books.annual_ledger(spark, output_dir).count() == ledger_df.count() > 3
    assert audit.one_to_one_bank_matching(spark, output_dir).isEmpty()
