"""Tests for one-to-one and batch matching of unreconciled bank lines to unpaid entries."""

import itertools
import random
from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql.functions import col, isnull, lit, when

from daybook.accounts import batches as batch_search
from daybook.accounts.batches import match_batches
from daybook.accounts.ledger import prepare_bank, prepare_entries
from daybook.plans import audit, sql
from daybook.sources.tables import read_table
from tests.support import (
    to_multiset,
    create_df,
    run_sql,
    get_sample_data_dir,
    write_tables,
)

CANDIDATE_PAIRS_SQL = sql.prepend_dependencies("""
SELECT bank_order, entry_id, delta, txn_date - processed_date AS gap_days
FROM typed_bank_statement l JOIN annual_ledger ON delta = account_gain
WHERE l.bank_id IS NULL AND NOT paid AND delta <> 0 AND gap_days BETWEEN 0 AND 7
""")

# Bank lines that pay a batch in full. Instalments are excluded because no subset of the
# batch's entries sums to one.
COMPLETE_BATCHES_SQL = sql.prepend_dependencies("""
SELECT bank_order, list(entry_id) FROM typed_bank_statement JOIN annual_ledger USING (bank_id)
GROUP BY bank_order, account_gain HAVING count(*) > 1 AND sum(delta) = account_gain
""")


def match_pairs_greedily(data_dir):
    matched_lines = set()
    matched_entries = set()
    matches = []
    pairs = run_sql(data_dir, CANDIDATE_PAIRS_SQL).fetchall()
    for pair in sorted(pairs, key=lambda pair: (pair[3], pair[0], pair[1])):
        if pair[0] not in matched_lines and pair[1] not in matched_entries:
            matched_lines.add(pair[0])
            matched_entries.add(pair[1])
            matches.append(pair)
    return matches


def entry(entry_id, amount, day, **cells):
    base_fields = {
        "entry_id": entry_id,
        "amount": str(amount),
        "processed": f"{day}/1/2016",
    }
    return {"entry_type": "income", "pay_method": "cheque", **base_fields, **cells}


def line(bank_order, amount, day):
    return {
        "bank_order": bank_order,
        "credit": str(amount),
        "txn_date": f"{day}/1/2016",
    }


@pytest.mark.parametrize("seed", [1, 2])
def test_duplicate_amounts_are_matched_greedily(spark, tmp_path, as_at_scale, seed):
    rng = random.Random(seed)

    def generate_fees(make_row):
        days_by_amount = {
            amount: rng.sample(range(1, 29), 7) for amount in range(1, 13)
        }
        amounts = rng.choices([1] * 6 + list(days_by_amount), k=500)
        return [
            make_row(i, fee, rng.choice(days_by_amount[fee]))
            for i, fee in enumerate(amounts)
        ]

    data_dir = write_tables(
        tmp_path,
        {"cash_book": generate_fees(entry), "bank_statement": generate_fees(line)},
    )
    expected = match_pairs_greedily(data_dir)
    assert {gap for *_, gap in expected} == set(range(8))
    assert to_multiset(audit.one_to_one_bank_matching(spark, data_dir)) == to_multiset(
        expected
    )


def test_greedy_matching_on_sample_edge_case_and_empty_data(
    spark, awkward_dir, empty_dir
):
    for data_dir in (get_sample_data_dir("sf0.01"), awkward_dir, empty_dir):
        assert to_multiset(
            audit.one_to_one_bank_matching(spark, data_dir)
        ) == to_multiset(match_pairs_greedily(data_dir))


def test_batch_requires_shared_attribute_and_uses_each_entry_once(spark, tmp_path):
    cash_book = [
        *[entry(entry_id, 2, day=4) for entry_id in range(1, 41)],
        entry(41, 7, day=9, counterparty="Ash", category="Bar"),
        entry(42, 500, day=20),
        entry(43, 8, day=9, counterparty="ASH ", category="Events"),
        entry(44, 1, day=9, counterparty="Birch", category="Admin"),
    ]
    statement = [
        line(1, 80, 6),
        line(2, 80, 7),
        line(3, 9, 10),
        line(4, 15, 10),
        line(5, 8, 10),
    ]
    data_dir = write_tables(
        tmp_path, {"cash_book": cash_book, "bank_statement": statement}
    )
    matches_df = audit.batch_payment_breakdown(spark, data_dir).select(
        "bank_order", "entry_id"
    )
    assert to_multiset(matches_df) == to_multiset(
        [*[(1, entry_id) for entry_id in range(1, 41)], (3, 43), (3, 44)]
    )


def test_batch_totals_reconcile_on_edge_case_data(
    spark, awkward_dir, empty_dir, as_at_scale
):
    assert audit.batch_payment_breakdown(spark, empty_dir).isEmpty()
    rows = audit.batch_payment_breakdown(spark, awkward_dir).collect()
    assert len({row.entry_id for row in rows}) == len(rows)
    for row in rows:
        batch_deltas = [
            other.delta for other in rows if other.bank_order == row.bank_order
        ]
        assert (sum(batch_deltas), len(batch_deltas)) == (row.account_gain, row.entries)


def test_batches_can_cover_partial_or_multiple_days(spark, tmp_path):
    amounts_by_day = {
        2: [11, 23, 47],
        5: [101],
        6: [203],
        15: [1000, 1010, 7777, 1020, 1040],
        17: [5000],
    }
    amounts = [
        (amount, day) for day in amounts_by_day for amount in amounts_by_day[day]
    ] + [(3, 28), (4000, 28)]
    cash_book = [entry(amount, amount, day) for amount, day in amounts]
    deposits = [(34, 3), (304, 8), (2030, 16), (7777, 16), (5003, 28)]
    statement = [line(amount, amount, day) for amount, day in deposits]
    data_dir = write_tables(
        tmp_path, {"cash_book": cash_book, "bank_statement": statement}
    )
    matches_df = audit.batch_payment_breakdown(spark, data_dir)
    assert to_multiset(
        matches_df.select("bank_order", "entry_id", "gap_days")
    ) == to_multiset(
        [
            (34, 11, 1),
            (34, 23, 1),
            (304, 101, 3),
            (304, 203, 2),
            (2030, 1010, 1),
            (2030, 1020, 1),
        ]
    )


def test_bank_line_falls_back_to_next_candidate_on_conflict(spark, tmp_path):
    cash_book = [entry(entry_id, 5, day=4) for entry_id in range(13)]
    statement = [line(bank_order, 15, day=6) for bank_order in range(5)]
    data_dir = write_tables(
        tmp_path, {"cash_book": cash_book, "bank_statement": statement}
    )
    rows = audit.batch_payment_breakdown(spark, data_dir).collect()
    assert len({row.entry_id for row in rows}) == len(rows) == 12
    assert len({row.bank_order for row in rows}) == 4


def test_candidates_are_not_generated_per_bank_line(spark, tmp_path, monkeypatch):
    few_entries = [entry(2**power, 2**power, day=2) for power in range(4)]
    many_entries = [entry(amount, amount, day=20) for amount in range(1000, 1200)]
    many_lines = [line(amount, amount, 3) for amount in (6, *range(100, 400))]
    same_amount_lines = [line(bank_order, 2001, 21) for bank_order in range(1000, 1300)]
    tables = {
        "cash_book": few_entries + many_entries,
        "bank_statement": many_lines + same_amount_lines,
    }
    candidate_counts = []
    original_attempts = batch_search._attempts

    def record_candidate_counts(*args):
        candidate_dfs = original_attempts(*args)
        candidate_counts.append(sum(df.count() for df in candidate_dfs))
        return candidate_dfs

    monkeypatch.setattr(batch_search, "_attempts", record_candidate_counts)
    matches_df = audit.batch_payment_breakdown(spark, write_tables(tmp_path, tables))
    expected = [(6, 2), (6, 4), (2001, 1000), (2001, 1001)]
    assert to_multiset(matches_df.select("account_gain", "entry_id")) == to_multiset(
        expected
    )
    # Each entry is in at most four sequences. Pairing every bank line with every start
    # position would generate 244,800 candidates.
    assert 0 < max(candidate_counts) <= 4 * (6 + 199)


@pytest.mark.parametrize("sign", [1, -1])
def test_candidate_pruning_preserves_all_matching_ranges(spark, sign):
    rng = random.Random(5)
    day = lit(date(2016, 1, 4))
    deltas = [sign * rng.randrange(1, 200) for _ in range(400)]
    prefix_sums = [0, *itertools.accumulate(deltas)]
    amounts = {
        *range(sign, sign * 400, sign),
        *[prefix_sums[n] for n in (19, 20, 21, 22, 150, 400)],
    }
    rows = zip(itertools.count(1), deltas, prefix_sums[1:])
    sequence_df = create_df(
        spark, "place bigint, delta bigint, total bigint", rows
    ).withColumns(
        {
            "inward": lit(sign > 0),
            "strength": lit(0),
            "label": lit(""),
            "processed": day,
        }
    )
    targets_df = create_df(spark, "account_gain bigint", zip(amounts)).withColumn(
        "first_day", day
    )

    by_end, by_amount = (
        df.collect() for df in batch_search._attempts(sequence_df, targets_df, 10)
    )
    position_by_total = {total: position for position, total in enumerate(prefix_sums)}
    candidates = [(row.first_place, row.place) for row in by_end]
    candidates += [
        (row.first_place, position_by_total.get(row.total, 0)) for row in by_amount
    ]

    def filter_matching_ranges(ranges):
        return sorted(
            (i, j)
            for i, j in ranges
            if i < j and prefix_sums[j] - prefix_sums[i - 1] in amounts
        )

    assert filter_matching_ranges(candidates) == filter_matching_ranges(
        itertools.combinations(range(1, 401), 2)
    )
    # Enumerating every end position would generate 79,800 candidates, and every amount twice that.
    assert len(candidates) < 12_000


@pytest.mark.parametrize("among_other_open_items", [False, True])
def test_recovers_batches_with_masked_bank_ids(spark, among_other_open_items):
    data_dir = get_sample_data_dir("sf0.01")
    cash_book_df = read_table(spark, data_dir, "cash_book")
    batches_df = cash_book_df.groupBy("bank_id").count().filter("count > 1")
    expected = {
        order: set(entry_ids)
        for order, entry_ids in run_sql(data_dir, COMPLETE_BATCHES_SQL).fetchall()
    }

    def read_masked_table(name):
        how = "left" if among_other_open_items else "inner"
        df = read_table(spark, data_dir, name).join(batches_df, "bank_id", how)
        return df.withColumn("bank_id", when(isnull("count"), col("bank_id")))

    statement_df = read_masked_table("bank_statement")
    # Lines that were never linked compete for entries but have no ground truth, so are not scored.
    labelled_lines = {
        row.bank_order for row in statement_df.filter("count > 1").collect()
    }
    predicted = defaultdict(set)
    entries_df = prepare_entries(read_masked_table("cash_book"))
    for row in match_batches(entries_df, prepare_bank(statement_df)).collect():
        if row.bank_order in labelled_lines:
            predicted[row.bank_order].add(row.entry_id)
    true_positives = sum(
        expected.get(order) == entry_ids for order, entry_ids in predicted.items()
    )
    assert true_positives >= 0.97 * len(predicted)
    assert true_positives >= 0.7 * len(expected)
