"""Tests for stored tables: atomic batches, order independence and idempotent replays."""

import random
from collections import defaultdict
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, lit

from daybook.accounts.ledger import LEDGER_DATES
from daybook.incremental.deliveries import StoredLedger
from daybook.plans import books, upkeep
from daybook.sources import stored
from daybook.sources.schemas import ENTRY_CELLS
from daybook.sources.stored import StoredTable
from tests.support import to_multiset, create_df, count_shuffled_rows, write_tables

SCHEMA = "key string, value int"


def make_batches_with_replay(rows, num_batches=3):
    rows = random.Random(7).sample(rows, len(rows))
    batches = [rows[start::num_batches] for start in range(num_batches)]
    return [*batches, batches[0]]


def test_upserts_deletions_and_compaction(spark, tmp_path):
    table, expected = StoredTable(spark, tmp_path, ["key"], max_parts=3), {}
    rng = random.Random(1)
    for version in range(6):
        batch = {
            key: rng.choice([None, version]) for key in rng.sample([None, *"abcd"], 3)
        }
        table.upsert(
            create_df(spark, SCHEMA, batch.items()), delete_where=isnull("value")
        )
        expected |= batch
        reopened = StoredTable(spark, tmp_path, ["key"])
        assert to_multiset(reopened.read()) == to_multiset(
            row for row in expected.items() if row[1] is not None
        )
        assert reopened.version == version
    assert len(table.superseded()) == 4
    active_files = " ".join(table.read().inputFiles())
    assert not any(folder in active_files for folder in table.superseded())


def test_small_batches_do_not_rewrite_large_table(spark, tmp_path):
    table = StoredTable(spark, tmp_path, ["id"], max_parts=2)
    table.create(spark.range(50_000))
    original_files = set(table.read().inputFiles())
    for deleted_id in range(4):
        table.upsert(spark.range(deleted_id, deleted_id + 1), delete_where=lit(True))
    assert original_files < set(table.read().inputFiles())
    assert table.read().agg(F.min("id"), count("id")).first() == (4, 49_996)


def test_single_key_read_prunes_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "BUCKET_BYTES", 40_000)
    table = StoredTable(spark, tmp_path, ["id"], max_parts=2, bucket_by=["id"])
    table.create(spark.range(200_000).withColumn("value", F.hash("id")))
    for value in (1, 2):
        table.upsert(spark.range(0, 200_000, 7).withColumn("value", lit(value)))

    def get_input_bytes(df):
        return sum(Path(urlparse(file).path).stat().st_size for file in df.inputFiles())

    reopened = StoredTable(spark, tmp_path, ["id"], bucket_by=["id"])
    pruned_df = reopened.read(near=create_df(spark, "id int", [(49,)]))
    assert pruned_df.filter("id = 49").collect() == [(49, 2)]
    assert get_input_bytes(pruned_df) < 0.1 * get_input_bytes(reopened.read())
    assert reopened.read().count() == 200_000
    assert reopened.read(near=spark.range(0)).isEmpty()


def test_replayed_version_is_ignored(spark, tmp_path):
    table = StoredTable(spark, tmp_path, ["key"])
    assert table.upsert(create_df(spark, SCHEMA, [("a", 1)]), version=4)
    assert not table.upsert(create_df(spark, SCHEMA, [("a", 2)]), version=4)
    assert table.read().collect() == [("a", 1)]


def test_uncommitted_batch_is_ignored(spark, tmp_path):
    table = StoredTable(spark, tmp_path, ["key"])
    with pytest.raises(FileNotFoundError):
        table.read()
    table.create(create_df(spark, SCHEMA, [("a", 1)]))
    table.upsert(create_df(spark, SCHEMA, [("a", 2), ("b", 2)]))
    [success_marker] = tmp_path.glob("batches-00000001-*/_SUCCESS")
    success_marker.unlink()
    assert table.read().collect() == [("a", 1)]
    table.upsert(create_df(spark, SCHEMA, [("a", 3)]))
    assert table.read().collect() == [("a", 3)]


def test_cash_book_edits_are_order_independent(
    spark, tmp_path, awkward_tables, as_at_scale
):
    cash_book = awkward_tables["cash_book"]
    edits = awkward_tables["cash_book_edits"]
    for batch_id, batch in enumerate(make_batches_with_replay(edits)):
        tables = {"cash_book": cash_book, "cash_book_edits": batch}
        data_dir = write_tables(tmp_path / str(batch_id), tables)
        merged_df = upkeep.apply_edits(spark, data_dir, tmp_path / "store")

    sorted_edits = sorted(edits, key=lambda edit: (edit["edited_at"], edit["edit_id"]))
    latest_by_id = {row["entry_id"]: row for row in cash_book + sorted_edits}
    assert to_multiset(merged_df) == to_multiset(
        (entry_id, *[row[column] for column in ENTRY_CELLS], row.get("edit_id"))
        for entry_id, row in latest_by_id.items()
        if not row.get("removed")
    )


def test_incremental_ledger_matches_full_recompute(
    spark, tmp_path, awkward_tables, awkward_dir, as_at_scale
):
    snapshots = []
    for batch_id, lines in enumerate(
        make_batches_with_replay(awkward_tables["bank_statement"])
    ):
        tables = {"cash_book": awkward_tables["cash_book"], "bank_statement": lines}
        data_dir = write_tables(tmp_path / str(batch_id), tables)
        snapshots.append(
            upkeep.apply_delivery(spark, data_dir, tmp_path / "store").collect()
        )

    assert to_multiset(snapshots[-1]) == to_multiset(snapshots[-2])
    assert to_multiset(row[:-1] for row in snapshots[-1]) == to_multiset(
        books.annual_ledger(spark, awkward_dir)
    )
    dates_by_entry = defaultdict(set)
    for row in [row for snapshot in snapshots for row in snapshot]:
        dates_by_entry[row.entry_id].add(
            tuple(row[date_col] for date_col in LEDGER_DATES)
        )
    assert all(
        row.changed == (len(dates_by_entry[row.entry_id]) > 1) for row in snapshots[-1]
    )


def test_ledger_merge_shuffles_only_affected_entries(
    spark, tmp_path, as_at_scale, monkeypatch
):
    cash_book = [
        {"entry_id": entry_id, "bank_id": entry_id} for entry_id in range(2000)
    ]
    lines = [{"bank_order": n, "bank_id": n, "txn_date": "1/8/2016"} for n in (0, 1999)]
    data_dir = write_tables(tmp_path, {"cash_book": cash_book, "bank_statement": lines})
    entries_df, bank_df = books.read_ledger_inputs(spark, data_dir)
    ledger = StoredLedger(spark, tmp_path / "store")
    ledger.create(entries_df, bank_df.limit(0))
    batches, original_upsert = [], ledger.table.upsert
    monkeypatch.setattr(
        ledger.table, "upsert", lambda df: batches.append(df) or original_upsert(df)
    )
    ledger.merge(bank_df)
    assert to_multiset(ledger.read().select("changed")) == {(True,): 2, (False,): 1998}
    for df in (*batches, ledger.read()):
        assert 2 <= count_shuffled_rows(df, "description") < 20


def test_overlapping_downloads_are_deduplicated(
    spark, tmp_path, awkward_tables, awkward_dir, as_at_scale
):
    for batch_id, lines in enumerate(
        make_batches_with_replay(awkward_tables["bank_statement"])
    ):
        data_dir = write_tables(
            tmp_path / str(batch_id), {"bank_statement": lines + lines[:9]}
        )
        merged_df = upkeep.apply_download(spark, data_dir, tmp_path / "store")

    lines_by_key = defaultdict(list)
    for line in sorted(books.typed_bank_statement(spark, awkward_dir).collect()):
        lines_by_key[line.bank_order if line.balance is None else line[2:]].append(line)
    assert max(map(len, lines_by_key.values())) > 5
    assert to_multiset(merged_df) == to_multiset(
        (*lines[0], len(lines)) for lines in lines_by_key.values()
    )
