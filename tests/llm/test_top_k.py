"""Tests that bit-sliced top-k search matches a brute-force sort of all inner products."""

import math
from fractions import Fraction

import numpy as np
import pytest

from daybook.llm import queries, sql, top_k
from daybook.llm.top_k import top_inner_products
from tests.llm.support import (
    assert_matches_brute_force,
    with_group_size_limit,
    vectors,
    with_conflicting_columns,
)
from tests.support import to_multiset, get_sample_data_dir


def brute_force_top_k(rows, query_ids, k):
    quantized = [
        (vec_id, [math.floor(64 * Fraction(x)) for x in vector])
        for vec_id, vector, _ in rows
    ]
    for query_id in query_ids:
        query = dict(quantized)[query_id]
        scored = [
            (-sum(map(int.__mul__, query, v)), i) for i, v in quantized if i != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scored)[:k], 1):
            yield query_id, rank, vec_id, -score


@pytest.mark.parametrize(
    "spread", [0.01, 0.3, 1e6], ids=["many ties", "usual", "wide scores"]
)
def test_results_match_brute_force_across_blocks(spark, spread):
    points = np.random.default_rng(0).standard_normal((700, 6)) * spread
    points[300:550] = points[0]
    rows = [(index - 100, point, 0) for index, point in enumerate(points)]
    vectors_df = vectors(spark, rows)
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    result_df = top_inner_products(
        vectors_df, queries_df, 7, block_rows=150, block_queries=30
    )
    assert to_multiset(result_df) == to_multiset(
        brute_force_top_k(rows, range(-100, 600, 10), 7)
    )


def test_handles_edge_case_vectors_and_duplicate_rows(spark):
    valid_rows = [
        (1, [1.0, -0.001], 0),
        (2, [0.0, 0.0], None),
        (3, [0.5], 0),
        (4, [], 0),
    ]
    valid_rows += [(5, [-1.0, 2.0, 3.0], 0)] * 2
    invalid_vectors = [None, [1.0, None], [np.nan, 1.0], [1.0, -np.inf]]
    rows = [
        *valid_rows,
        (None, [1.0, 1.0], 0),
        *[(9, vector, 0) for vector in invalid_vectors],
    ]
    vectors_df = with_conflicting_columns(vectors(spark, rows))
    assert to_multiset(top_inner_products(vectors_df, vectors_df, 20)) == to_multiset(
        brute_force_top_k(valid_rows, range(1, 6), 20)
    )


def test_large_finite_vectors_rank_exactly_and_raise_only_on_score_overflow(spark):
    points = [
        [1.0, 0.0],
        [5e7, 0.0],
        [0.0, 1.0],
        [1.0, 1.0],
        [-1.7e308, 2.0],
        [-1e30, 1e30],
    ]
    points += [[0.5, 0.0, 1e300], [0.25, 0.5], [2.0**51 - 1, -(2.0**51)]]
    rows = [(vec_id, point, 0) for vec_id, point in enumerate(points)]
    vectors_df = vectors(spark, rows)
    result_df = top_inner_products(
        vectors_df, vectors_df.filter("vec_id IN (0, 3, 6)"), 6, block_rows=4
    )
    assert to_multiset(result_df) == to_multiset(brute_force_top_k(rows, [0, 3, 6], 6))
    with pytest.raises(Exception, match="score of row 5 for query 2 exceeds 64 bits"):
        top_inner_products(vectors_df, vectors_df.filter("vec_id = 2"), 1).collect()


def test_duplicate_rows_do_not_skew_block_sizes(spark, monkeypatch):
    monkeypatch.setattr(
        top_k, "_index_block", with_group_size_limit(top_k._index_block, 200)
    )
    points = np.random.default_rng(1).standard_normal((600, 4))
    rows = [(vec_id, point, 0) for vec_id, point in enumerate(points)] + [
        (7, points[7], 0)
    ] * 900
    vectors_df = vectors(spark, rows)
    result_df = top_inner_products(
        vectors_df, vectors_df.filter("vec_id < 40"), 60, block_rows=100
    )
    assert to_multiset(result_df) == to_multiset(brute_force_top_k(rows, range(40), 60))


def test_returns_no_rows_without_candidates_or_queries(spark):
    single_row_df = vectors(spark, [(1, [1.0], 0)])
    empty_df = vectors(spark, [])
    for vectors_df, queries_df in [
        (single_row_df, single_row_df),
        (empty_df, single_row_df),
        (single_row_df, empty_df),
    ]:
        assert top_inner_products(vectors_df, queries_df, 3).collect() == []


def test_sample_embeddings_match_reference_sql(spark):
    data_dir = get_sample_data_dir("sf0.1")
    result_df = queries.bit_sliced_top_k(spark, data_dir)
    assert_matches_brute_force(result_df, data_dir, sql.TOP_INNER_PRODUCTS)
