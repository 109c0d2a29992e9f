"""Tests that HNSW-based deduplication matches a brute-force pairwise comparison of vectors."""

import numpy as np
import pytest

from daybook.llm import queries, sql
from daybook.llm.embedding_dedup import (
    SearchConfig,
    tune_beam_width,
    near_duplicate_vectors,
)
from daybook.llm.hnsw import build_graph, range_search
from tests.llm.support import (
    assert_matches_brute_force,
    find_connected_components,
    vectors,
    with_conflicting_columns,
)
from tests.support import to_multiset, get_sample_data_dir


def l2_normalize(points):
    return points / np.linalg.norm(points, axis=-1, keepdims=True)


def generate_vectors_at_cosine(rng, points, cosine):
    """Return random unit vectors with exactly the given cosine similarity to `points`."""
    noise = rng.standard_normal(points.shape)
    orthogonal = l2_normalize(
        noise - points * (noise * points).sum(axis=-1, keepdims=True)
    )
    return cosine * points + np.sqrt(1 - cosine**2) * orthogonal


def generate_embeddings_with_duplicates():
    rng = np.random.default_rng(0)
    base_points = l2_normalize(rng.standard_normal((1200, 32)))
    chain = [base_points[0]]
    for _ in range(30):
        chain.append(generate_vectors_at_cosine(rng, chain[-1], 0.94))
    cluster = generate_vectors_at_cosine(rng, np.tile(base_points[1], (400, 1)), 0.97)
    pairs = [
        generate_vectors_at_cosine(rng, base_points[2:80], cosine)
        for cosine in (0.93 + 1e-9, 0.93 - 1e-9, 0.99)
    ]
    return np.vstack(
        [
            base_points,
            chain,
            cluster,
            *pairs,
            np.tile(base_points[90], (50, 1)),
            3 * base_points[91:99],
        ]
    )


@pytest.mark.parametrize("shard_rows", [20_000, 400])
def test_neighbor_counts_and_components_match_brute_force(spark, shard_rows):
    points = generate_embeddings_with_duplicates()
    labels = (np.arange(len(points)) % 7 == 3).astype(int)
    adjacency = (l2_normalize(points) @ l2_normalize(points).T >= 0.93) & (
        labels[:, None] == labels
    )
    roots = find_connected_components(range(len(points)), zip(*np.nonzero(adjacency)))
    expected = [
        (i, int(adjacency[i].sum()) - 1, root, root == i) for i, root in roots.items()
    ]

    vectors_df = vectors(spark, zip(range(len(points)), points, labels))
    result_df = near_duplicate_vectors(
        vectors_df, 0.93, label="label", search=SearchConfig(shard_rows)
    )
    assert to_multiset(result_df) == to_multiset(expected)


def test_invalid_vectors_are_singletons_and_duplicate_rows_are_grouped(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [1.0, np.inf],
    ] * 2
    rows = [
        *[(vec_id, vector, 0) for vec_id, vector in enumerate(invalid_vectors, 100)],
        *[
            (1, [1.0, 0.0], 0),
            (1, [1.0, 0.0], 0),
            (2, [1e300, 1e299], 0),
            (3, [1e-320, 0.0], 0),
        ],
        *[
            (4, [1.0, 0.0, 0.0], 0),
            (5, [1.0, 0.0], None),
            (6, [1.0, 0.0], None),
            (7, [2.0], 0),
        ],
        (None, [1.0, 0.0], 0),
    ]
    result_df = near_duplicate_vectors(
        with_conflicting_columns(vectors(spark, rows)), 0.93, label="label"
    )
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in [*range(100, 112), 4, 5, 6, 7, None]
    ]
    assert to_multiset(result_df) == to_multiset(
        [*singletons, *[(vec_id, 3, 1, vec_id == 1) for vec_id in (1, 1, 2, 3)]]
    )


def test_empty_input_returns_no_components(spark):
    assert near_duplicate_vectors(vectors(spark, []), 0.93).collect() == []


def test_tuning_increases_beam_width_when_recall_is_low():
    rng = np.random.default_rng(1)
    points = l2_normalize(rng.standard_normal((4000, 64)))
    layers = build_graph(points)
    query_vectors = generate_vectors_at_cosine(rng, points[:1000], 0.935)

    def compute_recall(beam_width):
        return (
            sum(
                len(rows)
                for rows, _ in range_search(
                    points, layers, query_vectors, 0.93, beam_width
                )
            )
            / 1000
        )

    beam_width, audit_recall = tune_beam_width(
        points, layers, points, 0.93, SearchConfig(first_beam=1)
    )
    assert (
        compute_recall(1) < 0.9
        and 1 < beam_width <= 128
        and compute_recall(beam_width) >= 0.97
        and audit_recall >= 0.999
    )
    unreachable_config = SearchConfig(
        first_beam=128, audit_queries=5, target_recall=1.1
    )
    assert (
        compute_recall(
            tune_beam_width(points, layers, points, 0.93, unreachable_config)[0]
        )
        == 1
    )


def test_near_duplicate_clusters_do_not_increase_beam_width():
    rng = np.random.default_rng(4)
    base_points = l2_normalize(rng.standard_normal((3000, 64)))
    clusters = generate_vectors_at_cosine(
        rng, np.repeat(base_points[:3], 600, axis=0), 0.995
    )
    points = rng.permutation(np.vstack([base_points, clusters]))
    layers = build_graph(points)
    query_vectors = generate_vectors_at_cosine(rng, points[:1000], 0.931)
    query_indices = np.concatenate(
        [rows for rows, _ in range_search(points, layers, query_vectors, 0.93, 64)]
    )
    expected = (query_vectors @ points.T >= 0.93).sum(axis=1)
    assert np.mean(np.bincount(query_indices, minlength=1000) / expected) >= 0.998
    assert tune_beam_width(points, layers, points, 0.93, SearchConfig())[0] <= 64


def test_high_dimensional_vectors_use_hnsw_in_byte_limited_shards(spark):
    rng, audits = np.random.default_rng(2), []
    points = l2_normalize(rng.standard_normal((6000, 384)))
    points = np.vstack([points, generate_vectors_at_cosine(rng, points[:1000], 0.94)])
    vectors_df = vectors(
        spark, [(vec_id, point, 0) for vec_id, point in enumerate(points)]
    )
    result_df = near_duplicate_vectors(vectors_df, 0.93, report=audits.append)
    assert result_df.filter("component_id = vec_id - 6000").count() >= 998
    [(num_searches, num_exhaustive, max_beam_width, min_recall)] = audits
    assert (
        (num_searches, num_exhaustive) == (3, 0)
        and max_beam_width <= 512
        and min_recall >= 0.999
    )


def test_sample_embeddings_match_reference_sql(spark):
    data_dir = get_sample_data_dir("sf0.01")
    result_df = queries.embedding_near_duplicates(spark, data_dir)
    assert_matches_brute_force(result_df, data_dir, sql.EMBEDDING_NEAR_DUPLICATES)
