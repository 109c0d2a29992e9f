"""Tests for physical plan properties that keep jobs fast on large datasets."""

import re

import pytest

from daybook.plans import analysis, books, two_date
from tests.support import get_executed_plan, plans_run, get_sample_data_dir, settings


@pytest.fixture
def plan_of(spark, as_at_scale):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield lambda job: get_executed_plan(job(spark, get_sample_data_dir("sf0.001")))


def test_reconciliation_shuffles_once_and_prunes_unused_columns(plan_of):
    plan = plan_of(books.bank_reconciliation)
    assert plan.count("Exchange") == 1
    scanned_columns = set(
        re.findall(r"(\w+):\w+", " ".join(re.findall("ReadSchema: struct<(.*)>", plan)))
    )
    assert scanned_columns == {"bank_id", "entry_type", "amount", "debit", "credit"}


def test_yearly_totals_partially_aggregate_cash_book_before_shuffle(plan_of):
    plan_lines = plan_of(analysis.multi_year_category_accounts).splitlines()
    scan_index = next(
        i for i, line in enumerate(plan_lines) if "cash_book.parquet" in line
    )
    first_operator = next(
        line
        for line in plan_lines[scan_index::-1]
        if re.search("Exchange|Aggregate", line)
    )
    assert "partial_sum" in first_operator


@pytest.mark.usefixtures("plan_of")
def test_two_date_job_scans_each_table_once_without_hot_key_sampling(spark):
    with plans_run(spark) as plans:
        two_date.lenient_accounting_run(spark, get_sample_data_dir("sf0.001"))
    for marker, expected_count in [
        ("cash_book.parquet", 1),
        ("bank_statement.parquet", 1),
        ("Sample", 0),
    ]:
        assert sum(marker in plan for plan in plans) == expected_count


def test_date_filter_does_not_duplicate_parsing(plan_of):
    assert (
        plan_of(two_date.category_net).count("concat_ws(-, substring_index(incurred")
        == 1
    )
