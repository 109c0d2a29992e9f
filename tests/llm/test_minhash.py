"""Tests that MinHash deduplication matches a brute-force pairwise comparison of shingle sets."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from daybook.llm import frames, minhash, prefix_filter, queries, sql
from daybook.llm.minhash import MinHashConfig, drop_near_duplicates, near_duplicates
from daybook.llm.shingles import compute_half_band_keys, build_shingle_sets
from daybook.sources.workspace import freeze
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_preserves_conflicting_columns,
    assert_matches_brute_force,
    documents,
    generate_text,
    with_group_size_limit,
    find_connected_components,
    with_conflicting_columns,
    split_words,
)
from tests.support import to_multiset, create_df, get_sample_data_dir


def extract_shingles(text):
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[start : start + 5])
        for start in range(max(1, len(words) - 4))
        if words
    }


def brute_force_deduplicate(texts):
    shingle_sets = [extract_shingles(text) for text in texts]
    edges = [
        (i, j)
        for (i, a), (j, b) in itertools.combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= 75 * len(a | b)
    ]
    roots = find_connected_components(range(len(texts)), edges)
    return [
        (i, len(shingles), roots[i], roots[i] == i)
        for i, shingles in enumerate(shingle_sets)
    ]


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(["", generate_text(rng, 1)])
    return " ".join(words)


def generate_near_duplicate_texts():
    rng = random.Random(0)
    template = generate_text(rng, 120)
    passage = generate_text(rng, 40)
    edit_chain = [generate_text(rng, 100)]
    for _ in range(40):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    numbers = [str(number) for number in range(104)]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[apply_random_edits(rng, template, rng.randrange(7)) for _ in range(250)],
        *[f"{passage} {generate_text(rng, rng.randrange(25))}" for _ in range(100)],
        *edit_chain,
        *["Two  WORDS", "two\nwords", "two\u00a0words", "É", "é"],
        *[" ".join(numbers), " ".join(numbers[:79]), " ".join(numbers[26:])],
        *[
            apply_random_edits(rng, generate_text(random.Random(1), 40_000), num_edits)
            for num_edits in (0, 500, 5000)
        ],
    ]
    rng.shuffle(texts)
    return texts


def test_components_match_brute_force(spark):
    texts = generate_near_duplicate_texts()
    docs_df = with_conflicting_columns(documents(spark, texts))
    assert to_multiset(near_duplicates(docs_df)) == to_multiset(
        brute_force_deduplicate(texts)
    )


def test_small_blocks_and_shuffle_joins_match_brute_force(
    spark, as_at_scale, monkeypatch
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", -1)
    texts = generate_near_duplicate_texts()
    config = MinHashConfig(block_documents=16, block_shingles=30_000)
    config = config._replace(crowded_above=1)
    result_df = near_duplicates(documents(spark, texts), matching=config)
    assert to_multiset(result_df) == to_multiset(brute_force_deduplicate(texts))


@pytest.fixture
def meetings(monkeypatch):
    """Return a list that records the number of documents sent to each verification task."""
    group_sizes, original_verify = [], minhash._verify

    def verify_spy(texts_df, assignments_df, config):
        group_sizes.extend(
            size for _, size in assignments_df.groupBy("meeting").count().collect()
        )
        return original_verify(texts_df, assignments_df, config)

    monkeypatch.setattr(minhash, "_verify", verify_spy)
    return group_sizes


def test_sparse_cluster_is_not_replicated_per_outlier(spark, meetings):
    rng = random.Random(3)
    template = generate_text(rng, 150)
    variants = [
        apply_random_edits(rng, template, rng.randrange(1, 16)) for _ in range(2000)
    ]
    near_duplicates(documents(spark, variants))
    assert sum(meetings) < 4 * 2000


def test_near_duplicate_cluster_verification_scales_linearly(spark, meetings):
    template = generate_text(random.Random(2), 150)
    docs_df = documents(spark, [f"{template} copy {i}" for i in range(4000)])
    result_df = near_duplicates(docs_df, matching=MinHashConfig(block_documents=100))
    assert to_multiset(result_df.select("component_id")) == {(0,): 4000}
    assert sum(meetings) < 2 * 4000 and max(meetings) < 300


def test_shared_passage_does_not_inflate_verification_candidates(spark, meetings):
    rng = random.Random(6)
    passage = generate_text(rng, 60)
    pages = [f"{passage} page{i} {generate_text(rng, 59)}" for i in range(8000)]
    duplicates = [f"{page} again" for page in pages[:1500]]
    docs_df = documents(spark, pages + duplicates)
    result_df = near_duplicates(docs_df, matching=MinHashConfig(block_documents=100))
    assert to_multiset(result_df.select("doc_id", "component_id")) == to_multiset(
        (n, n % 8000) for n in range(9500)
    )
    assert sum(meetings) <= 1.05 * 2 * len(duplicates)


def test_prefix_filter_keeps_similar_sets_in_same_partition(spark, monkeypatch):
    monkeypatch.setattr(prefix_filter, "PART_SHINGLES", 3000)
    rng, shingle_sets = random.Random(7), {}
    for set_id in range(1500):
        cluster_id = set_id // 3
        shingle_pool = [
            *range(6),
            *range(100 * cluster_id + 10, 100 * cluster_id + 10 + cluster_id % 12),
        ]
        shingle_sets[set_id] = {
            shingle for shingle in shingle_pool if rng.random() < 0.85
        } or {0}
    packed_sets = [
        np.array(list(shingles), np.int64).tobytes()
        for shingles in shingle_sets.values()
    ]
    block_ids = [rng.randrange(4) for _ in shingle_sets]
    table = pa.table(
        {"block": block_ids, "tag": list(shingle_sets), "shingles": packed_sets}
    )
    partition_by_id = dict(
        prefix_filter.partition_by_prefix(
            spark.createDataFrame(table), 75, freeze
        ).collect()
    )
    partition_pairs = [
        (partition_by_id.get(i, i), partition_by_id.get(j, j))
        for (i, a), (j, b) in itertools.combinations(shingle_sets.items(), 2)
        if 4 * len(a & b) >= 3 * len(a | b)
    ]
    assert (
        all(left == right for left, right in partition_pairs)
        and len(set(partition_pairs)) > 150
    )


def test_duplicate_ids_do_not_skew_verification_tasks(spark, monkeypatch):
    monkeypatch.setattr(
        minhash, "_link_meeting", with_group_size_limit(minhash._link_meeting, 200)
    )
    duplicate_text, template = (
        generate_text(random.Random(seed), 150) for seed in (4, 5)
    )
    rows = [(1, f"{duplicate_text} end"), *[(5, duplicate_text)] * 400, (9, template)]
    rows += [(7, f"{template} copy {i}") for i in range(300)]
    docs_df = create_df(spark, "doc_id bigint, text string", rows)
    result_df = near_duplicates(docs_df, matching=MinHashConfig(block_documents=50))
    expected = {(1, 1): 1, (5, 1): 400, (7, 7): 300, (9, 7): 1}
    assert to_multiset(result_df.select("doc_id", "component_id")) == expected


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    rows = [
        (5, "a b"),
        (3, "A B"),
        (3, "A B"),
        (None, "a b"),
        (7, None),
        (8, None),
        (9, "c"),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, "doc_id bigint, text string", rows)
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        rows[2:]
    )
    assert_preserves_conflicting_columns(deduplicated_df)


def test_empty_input_returns_no_components(spark):
    assert near_duplicates(documents(spark, [])).collect() == []


def test_sample_corpus_matches_reference_sql(spark):
    data_dir = get_sample_data_dir("sf0.01")
    result_df = queries.minhash_near_duplicates(spark, data_dir)
    assert_matches_brute_force(result_df, data_dir, sql.SHINGLE_NEAR_DUPLICATES)


@given(st.lists(st.text("aAb \né\x00", max_size=60), max_size=6))
def test_shingle_hashing_preserves_intersection_sizes(texts):
    hashes, offsets = build_shingle_sets(pa.array(texts, pa.string()), 5)
    hashed_sets = [set(hashes[start:stop]) for start, stop in zip(offsets, offsets[1:])]
    for i, j in itertools.product(range(len(texts)), repeat=2):
        assert len(hashed_sets[i] & hashed_sets[j]) == len(
            extract_shingles(texts[i]) & extract_shingles(texts[j])
        )


def test_half_band_key_collisions_match_binomial_mean_and_variance():
    spans = [
        (pair * 100, pair * 100 + length) for pair in range(3000) for length in (84, 64)
    ]
    texts = pa.array([" ".join(map(str, range(*span))) for span in spans])
    keys = compute_half_band_keys(
        *build_shingle_sets(texts, 5), collections=24, hashes_each=3
    )
    collision_counts = (keys[::2] == keys[1::2]).sum(axis=1)
    probability = 0.75**3
    assert np.mean(collision_counts) == pytest.approx(24 * probability, rel=0.02)
    assert np.var(collision_counts) == pytest.approx(
        24 * probability * (1 - probability), rel=0.1
    )
