"""Test that quotient filters are lossless and collocations match brute-force n-gram counting."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daybook.llm import collocations as mining_module
from daybook.llm import frames, queries, sql
from daybook.llm.collocations import CollocationConfig, collocations, rank_collocations
from daybook.llm.phrase_counts import CountingConfig
from daybook.llm.quotient_filter import KeyCodec, count_keys, merge, build_filters
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_brute_force,
    with_conflicting_columns,
)
from tests.support import to_multiset, create_df, get_sample_data_dir


@settings(deadline=None, max_examples=300)
@given(st.data(), st.integers(1, 5), st.integers(1, 40), st.integers(0, 12))
def test_merged_filters_preserve_all_tuples_and_counts(
    data, n_ids, id_bits, partition_bits
):
    id_strategy = st.integers(0, 2**id_bits - 1) | st.integers(0, 1)
    shard_strategy = st.lists(
        st.tuples(*[id_strategy] * n_ids), min_size=1, max_size=30
    )
    shards = data.draw(st.lists(shard_strategy, min_size=1, max_size=3))
    scale = data.draw(id_strategy) + 1
    codec, filters = KeyCodec(n_ids, id_bits), []
    for shard in shards:
        key_counts = count_keys(codec.to_keys(np.array(shard).T))
        filters += build_filters(
            key_counts._replace(counts=key_counts.counts * scale),
            codec.widths,
            partition_bits,
        )

    keys, counts = merge(filters, codec.widths)
    actual = sorted(zip(map(tuple, codec.to_ids(keys).tolist()), counts.tolist()))
    assert actual == sorted(
        (ids, n * scale) for ids, n in Counter(sum(shards, [])).items()
    )


def test_filters_are_smaller_than_raw_keys_and_evenly_partitioned():
    codec = KeyCodec(2, 16)
    key_counts = count_keys(codec.to_keys([np.ones(60_000), np.arange(60_000)]))
    filters = list(build_filters(key_counts, codec.widths, 3))
    buffers = [
        buf
        for f in filters
        for buf in (f.occupieds, f.run_ends, *f.remainders, *f.counters)
    ]
    assert 8 * sum(map(len, buffers)) / 60_000 < 19
    assert all(7000 < f.slots < 8000 for f in filters)


def brute_force_collocations(rows, config):
    counts, word_totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(
            "[.,;:!?\x0a-\x0d]", (text or "").encode().lower().decode()
        ):
            words = re.findall("[^ \t]+", segment)
            word_totals[lang] += len(words)
            for n in range(1, config.max_words + 1):
                counts.update(
                    (lang, ngram) for ngram in zip(*[words[i:] for i in range(n)])
                )
    candidates = {
        k: freq
        for k, freq in counts.items()
        if len(k[1]) > 1 and freq >= config.min_count
    }
    subsumed = {
        (lang, subphrase)
        for (lang, words), freq in candidates.items()
        for n in range(2, len(words))
        for subphrase in zip(*[words[i:] for i in range(n)])
        if 100 * freq >= config.absorbing_percent * counts[lang, subphrase]
    }
    results = []
    for lang, words in candidates.keys() - subsumed:
        freq = counts[lang, words]
        split_counts = [
            (counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        scores = [
            1_000_000 * freq * freq // (left * right) for left, right in split_counts
        ]
        weakest_split = split_counts[scores.index(min(scores))]
        results.append(
            (
                lang,
                " ".join(words),
                freq,
                *weakest_split,
                word_totals[lang],
                min(scores),
            )
        )
    return results


def generate_edge_case_rows():
    rng = random.Random(1)
    phrases = [
        "new York",
        "NEW",
        "york city",
        "a a",
        "a",
        "É",
        "é b",
        "\x00",
        "c d",
        "\U0001f600",
    ]
    phrases += ["Ａ", "once upon a time", "e", "f"]
    separators = [" "] * 12 + [
        "\t",
        "  ",
        ".",
        ", ",
        "\r\n",
        "\v",
        "\f",
        "!?",
        ";",
        ":",
    ]

    def generate_document():
        return "".join(
            rng.choice(phrases) + rng.choice(separators) for _ in range(40)
        ).rstrip(" ")

    rows = [
        (rng.choice(["en", "en", "und", None, ""]), generate_document())
        for _ in range(120)
    ]
    rows += [("odd", text) for text in EDGE_CASE_TEXTS * 4]
    return [*rows, ("en", "very long text " * 100_000), ("en", "rare words here")]


@pytest.mark.parametrize(
    "mining, counting",
    [
        (CollocationConfig(min_count=3), CountingConfig()),
        (
            CollocationConfig(4, 2, 70),
            CountingConfig(shard_tokens=1, merge_slots=20_000, fan_out_bits=2),
        ),
    ],
)
def test_collocations_match_brute_force(
    spark, as_at_scale, monkeypatch, mining, counting
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    rows = generate_edge_case_rows()
    docs = with_conflicting_columns(
        create_df(spark, "lang string, text string", rows)
    ).repartition(5)
    actual = collocations(docs, mining=mining, counting=counting)
    expected = brute_force_collocations(rows, mining)
    assert to_multiset(actual) == to_multiset(expected)

    ranks, expected_ranked = Counter(), []
    for lang, *rest in sorted(
        expected, key=lambda row: (-row[6], -row[2], row[1].encode())
    ):
        ranks[lang] += 1
        expected_ranked += [(lang, ranks[lang], *rest)] * (ranks[lang] <= 20)
    assert to_multiset(rank_collocations(actual, 20)) == to_multiset(expected_ranked)


def test_ranks_many_ties_in_multiple_stages(spark, monkeypatch):
    monkeypatch.setattr(mining_module, "_RANKED_AT_ONCE", 4)
    rows = [("en", f"w {i:03}", 10, 5) for i in reversed(range(500))]
    candidates = create_df(
        spark, "lang string, phrase string, a bigint, score bigint", rows
    )
    ranked = rank_collocations(candidates, 3).select("rank", "phrase")
    assert to_multiset(ranked) == to_multiset(
        [(1, "w 000"), (2, "w 001"), (3, "w 002")]
    )


def test_scores_are_exact_beyond_64_bits(spark):
    freq, left, right = 10**15 - 1, 10**15, 10**15
    counts = create_df(
        spark, "a bigint, l bigint, r bigint", [(freq, left, right), (freq, freq, freq)]
    )
    assert [row[0] for row in counts.selectExpr(mining_module._SCORE).collect()] == [
        999_999,
        10**6,
    ]


@pytest.mark.parametrize(
    "rows", [[], [(None, None), ("en", " . ")], [("en", "too rare")]]
)
def test_returns_no_collocations_without_frequent_words(spark, rows):
    assert rank_collocations(
        collocations(create_df(spark, "lang string, text string", rows)), 5
    ).isEmpty()


def test_query_matches_reference_sql(spark):
    data_dir = get_sample_data_dir("sf0.001")
    result = queries.strongest_collocations(spark, data_dir)
    assert_matches_brute_force(result, data_dir, sql.STRONGEST_COLLOCATIONS)
