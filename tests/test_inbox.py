"""Tests for exactly-once ingestion of CSV exports. The malformed files are synthetic."""

import pytest
from pyspark.errors import StreamingQueryException

from daybook.plans import streams
from daybook.sources import folders
from daybook.sources.schemas import SCHEMAS
from daybook.sources.tables import read_table
from daybook.streaming.inbox import stream_inbox
from tests.support import to_csv_bytes, to_multiset

BILL_COLUMNS = list(SCHEMAS["previous_bills"])
MEMBERS = list(SCHEMAS["members"])
STATEMENT = list(SCHEMAS["bank_statement"])
MEMBER_ROW = ["aa1", "1/1/2016", "Yes", "7", "a\r\nb", 'c\n"d"\r']
BANK_STATEMENT_ROW = ["12", "", "1/2/2016", " fee ", "£1,000", "", ""]


def loaded(table_name, *rows):
    return [(table_name, [text or None for text in row]) for row in rows]


def read_quarantine(spark, data_dir):
    quarantine_df = spark.read.parquet(str(data_dir / "quarantine.parquet"))
    return quarantine_df.select("file_name", "header", "reason")


def test_ingests_files_exactly_once_across_restarts(spark, tmp_path, monkeypatch):
    inbox = tmp_path / "inbox"
    output_dir = tmp_path / "out"
    inbox.mkdir()
    assert (
        streams.load_inbox(spark, inbox, output_dir).isEmpty()
        and read_quarantine(spark, output_dir).isEmpty()
    )

    bills = [["aa1", "-5"], ["aa1", "-5"], ["", ""]]
    (inbox / "copy [1] 5%.csv").write_bytes(
        to_csv_bytes([BILL_COLUMNS, *bills], ["\r\n"])
    )
    assert to_multiset(streams.load_inbox(spark, inbox, output_dir)) == to_multiset(
        loaded("previous_bills", *bills)
    )

    new_files = {
        "b.csv": to_csv_bytes([MEMBERS[::-1], MEMBER_ROW[::-1]], ["\r\n"]),
        "c.csv": to_csv_bytes([STATEMENT, BANK_STATEMENT_ROW]),
        "d.csv": to_csv_bytes([[*BILL_COLUMNS, "note"], ["x", "1", "y"]]),
        "e.csv": to_csv_bytes(
            [STATEMENT, BANK_STATEMENT_ROW, ["twelve", *BANK_STATEMENT_ROW[1:]]]
        ),
        "f.csv": b'member_id,payment\nbb2,"1\n',
    }
    for name, content in new_files.items():
        (inbox / name).write_bytes(content)
    move_parts = folders.move_parts

    def fail_on_members_move(session, source, target):
        if target.endswith("members.parquet") and "00000000" not in source:
            raise OSError("stopped by the test")
        move_parts(session, source, target)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by"
    ):
        patch.setattr(folders, "move_parts", fail_on_members_move)
        streams.load_inbox(spark, inbox, output_dir)

    assert to_multiset(streams.load_inbox(spark, inbox, output_dir)) == to_multiset(
        [*loaded("previous_bills", *bills), *loaded("members", MEMBER_ROW)]
        + loaded("bank_statement", BANK_STATEMENT_ROW)
    )
    assert read_table(spark, output_dir, "bank_statement").first().bank_order == 12
    assert to_multiset(read_quarantine(spark, output_dir)) == to_multiset(
        [
            ("d.csv", [*BILL_COLUMNS, "note"], "no sheet has these headers"),
            ("e.csv", STATEMENT, "row 2 cannot be read"),
            ("f.csv", BILL_COLUMNS, "a quote is not closed"),
        ]
    )


def test_running_stream_applies_custom_header_mapping(spark, tmp_path):
    inbox = tmp_path / "inbox"
    headers = {"previous_bills": {"payment": "Paid"}}
    inbox.mkdir()
    stream = stream_inbox(
        spark, inbox, tmp_path / "out", headers, every="200 milliseconds"
    )
    try:
        (tmp_path / "draft").write_bytes(
            to_csv_bytes([["Paid", "member_id"], ["3", "aa1"]])
        )
        (tmp_path / "draft").rename(inbox / "a.csv")
        stream.query.processAllAvailable()
        assert to_multiset(stream.read()) == to_multiset(
            loaded("previous_bills", ["aa1", "3"])
        )
    finally:
        stream.query.stop()
