"""Tests for connected components and fuzzy name matching against brute-force references."""

import itertools
import random

from daybook.accounts.counterparties import group_name_variants
from daybook.operators.linking import connected_components, build_one_edit_edges
from tests.support import create_df


def reference_component_roots(edges):
    components = {}
    for source, target in edges:
        merged = components.get(source, {source}) | components.get(target, {target})
        components.update(dict.fromkeys(merged, merged))
    return {
        node: min(members)
        for node, members in components.items()
        if node != min(members)
    }


def is_one_edit_apart(left, right):
    shorter, longer = sorted([left, right], key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(left, right)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_connected_components_handles_long_chains_and_hubs(spark, as_at_scale):
    shuffled_nodes = random.Random(2).sample(range(1000, 1200), 200)
    edges = [
        *itertools.pairwise(range(100)),
        *itertools.pairwise(shuffled_nodes),
        *[(5000, spoke) for spoke in range(4900, 5100)],
        (9000, 9000),
    ]
    actual = connected_components(
        create_df(spark, "node bigint, target bigint", edges)
    ).collect()
    assert sorted(actual) == sorted(reference_component_roots(edges).items())


def test_one_edit_edges_yield_same_components_as_brute_force(spark, as_at_scale):
    rng = random.Random(4)
    names = {"", "z", "xy", "yx"}
    names |= {"".join(rng.choices("abé🎉 ", k=rng.randint(3, 6))) for _ in range(150)}
    edges = build_one_edit_edges(
        create_df(spark, "name string", zip(names)), "name"
    ).collect()
    one_edit_pairs = [
        pair for pair in itertools.combinations(names, 2) if is_one_edit_apart(*pair)
    ]
    assert all(is_one_edit_apart(*edge) for edge in edges)
    assert reference_component_roots(edges) == reference_component_roots(one_edit_pairs)


def test_long_names_are_compared_without_truncation(spark):
    prefix = "long name " * 300
    names = [
        prefix + "ab",
        prefix + "ab",
        prefix + "ac",
        prefix + "xy",
        "n" * 63,
        "n" * 64,
        "n" * 65,
    ]
    groups = group_name_variants(
        create_df(spark, "counterparty string", zip(names))
    ).collect()
    canonical_names = [names[0]] * 3 + [names[3]] + [names[4]] * 3
    assert {row.counterparty: row.group_name for row in groups} == dict(
        zip(names, canonical_names)
    )


def test_edge_count_is_linear_in_number_of_similar_names(spark):
    names = [(f"Firm {chr(0x4E00 + offset)}",) for offset in range(500)]
    assert (
        build_one_edit_edges(create_df(spark, "name string", names), "name").count()
        == 499
    )
