"""Tests for cross-report invariants that must hold for any input data."""

from collections import Counter
from itertools import pairwise

import pytest
from daybook.plans import analysis, annual, audit, books
from tests.awkward_books import generate_tables
from tests.support import write_tables


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("laws"), generate_tables(seed=2))


@pytest.fixture(scope="module")
def ledger(spark, data_dir):
    return [
        entry for entry in books.annual_ledger(spark, data_dir).collect() if entry.delta
    ]


def totals(rows, key_col, value_col):
    totals_by_key = Counter()
    for row in rows:
        totals_by_key[row[key_col]] += row[value_col] or 0
    return totals_by_key


def test_total_assets_equal_bank_plus_cash_plus_net_accruals(spark, data_dir, ledger):
    def sum_deltas_before(date_col, as_of):
        return sum(
            entry.delta
            for entry in ledger
            if entry[date_col] and entry[date_col] < as_of
        )

    for sheet in annual.daily_balance_sheet(spark, data_dir).collect():
        accruals = sum_deltas_before(
            "accounting_date", sheet.as_of
        ) - sum_deltas_before("payment_date", sheet.as_of)
        assert sheet.total_assets == sheet.bank_balance + sheet.cash_in_hand + accruals


def test_schedules_omissions_and_ageing_reconcile_to_debtors_and_creditors(
    spark, data_dir
):
    start, end = sorted(annual.year_end_balance_sheets(spark, data_dir).collect())
    lines = annual.debtor_creditor_schedules(spark, data_dir).collect()
    schedule_totals = totals(lines, "schedule", "amount")
    omitted_totals = totals(
        annual.schedule_omissions(spark, data_dir).collect(), "as_of", "delta"
    )
    for boundary, sheet in [("start", start), ("end", end)]:
        unpaid = schedule_totals[f"unpaid_{boundary}"]
        assert (
            unpaid
            == schedule_totals[f"debtors_{boundary}"]
            - schedule_totals[f"creditors_{boundary}"]
        )
        assert unpaid + omitted_totals[sheet.as_of] == sheet.debtors - sheet.creditors
    aged_totals = totals(
        analysis.aged_open_items(spark, data_dir).collect(), "side", "total"
    )
    assert aged_totals == {"debtors": end.debtors, "creditors": end.creditors}


def test_counterparty_closing_balance_equals_unpaid_total(spark, data_dir, ledger):
    lines = sorted(analysis.counterparty_statements(spark, data_dir).collect())
    unpaid = [
        entry for entry in ledger if entry.accounting_date and not entry.payment_date
    ]
    unpaid_totals = totals(unpaid, "counterparty", "delta")
    closing_balances = {line.counterparty: line.outstanding for line in lines}
    assert closing_balances == {name: unpaid_totals[name] for name in closing_balances}


def test_allocations_do_not_exceed_original_amounts(spark, data_dir, ledger):
    allocations = audit.instalment_allocation(spark, data_dir).collect()
    bank_lines = books.typed_bank_statement(spark, data_dir).collect()
    for key_col, rows, value_col in [
        ("entry_id", ledger, "delta"),
        ("bank_order", bank_lines, "account_gain"),
    ]:
        original_amounts = totals(rows, key_col, value_col)
        allocated = totals(allocations, key_col, "allocated")
        assert all(
            0 < amount / original_amounts[row_id] <= 1
            for row_id, amount in allocated.items()
        )
