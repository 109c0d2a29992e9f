"""Tests that the year-end carry-forward preserves all rows and leaves later reports unchanged."""

import pytest

from daybook.accounts import carry_forward
from daybook.plans import books
from daybook.plans.upkeep import year_end_carry_forward_run
from daybook.sources.tables import read_table
from tests.support import to_multiset, plans_run, count_shuffled_rows


def test_output_with_missing_row_is_not_published(
    spark, tmp_path, awkward_dir, monkeypatch
):
    original_fn = carry_forward.with_fate
    monkeypatch.setattr(
        carry_forward, "with_fate", lambda *args: original_fn(*args).offset(1)
    )
    with pytest.raises(carry_forward.RowMismatchError):
        year_end_carry_forward_run(spark, awkward_dir, output_dir=tmp_path)
    with pytest.raises(FileNotFoundError):
        read_table(spark, tmp_path, "cash_book")


def test_rejects_input_dir_as_output_dir(spark, awkward_dir):
    with pytest.raises(FileExistsError):
        year_end_carry_forward_run(
            spark, awkward_dir, output_dir=f"file://{awkward_dir}/"
        )


def test_archived_rows_are_not_shuffled(spark, as_at_scale):
    ids_df = spark.range(2000)
    entries_df = ids_df.selectExpr("id AS entry_id", "string(id) AS description")
    status_expr = "if(id % 100 = 0, 'open', 'archived') AS status"
    statuses_df = ids_df.selectExpr("'cash_book' AS sheet", "id AS row_id", status_expr)
    flagged_df = carry_forward.with_fate(
        entries_df, statuses_df, "cash_book", "entry_id", lambda df: df
    )
    assert 20 <= count_shuffled_rows(flagged_df, "description") < 40
    assert to_multiset(flagged_df) == to_multiset(
        (n, str(n), n % 100 != 0) for n in range(2000)
    )


def test_validation_reports_mismatched_row_id_without_shuffling_matching_rows(spark):
    source_df = spark.range(3000).selectExpr(
        "id AS entry_id", "string(id) AS description"
    )
    with plans_run(spark) as plans:
        carry_forward.validate_rows_preserved(source_df, source_df, "entry_id")
    assert "hashpartitioning(entry_id" not in "".join(plans)

    missing_row_df = source_df.filter("entry_id != 7")
    duplicate_row_df = source_df.union(source_df.filter("entry_id = 7"))
    modified_row_df = source_df.selectExpr(
        "entry_id", "nullif(description, '7') AS description"
    )
    for stored_df in (missing_row_df, duplicate_row_df, modified_row_df):
        with pytest.raises(carry_forward.RowMismatchError, match="entry_id 7 "):
            carry_forward.validate_rows_preserved(source_df, stored_df, "entry_id")
