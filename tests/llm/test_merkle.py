"""Tests Merkle manifests and proofs against a pure-Python tree. Tampered texts are synthetic."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, replace

from daybook.llm import frames, merkle
from daybook.llm.merkle import build_manifest, verify_rows
from tests.llm.plain_merkle import (
    FIELDS,
    compute_root_from_proof,
    hash_leaf,
    build_proofs,
)
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
)
from tests.support import losing_shuffle_output, settings


def corpus(sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return [
        {
            "doc_id": index * 7919 % 1009 - 500,
            "text": EDGE_CASE_TEXTS[index % len(EDGE_CASE_TEXTS)],
            "lang": [None, "", "en"][index % 3],
            "source": source,
            "n_chars": index if index % 4 else None,
        }
        for index, source in enumerate(sources)
    ]


def table(spark, rows):
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA)
    ).repartition(3)


def collect_sorted_rows(verification_df):
    rows = [
        (*row[:4], [tuple(step) for step in row.proof], *row[5:])
        for row in verification_df.collect()
    ]
    return sorted(rows, key=repr)


def compute_expected_rows(rows, arity=3, alter=lambda row: row):
    expected = []
    for row, leaf, subroot, root, proof in build_proofs(rows, FIELDS, arity):
        computed_root = compute_root_from_proof(hash_leaf(alter(row), FIELDS), proof)
        expected.append(
            (
                row["doc_id"],
                leaf,
                subroot,
                root,
                proof,
                computed_root,
                computed_root == root,
            )
        )
    return sorted(expected, key=repr)


@pytest.mark.parametrize(
    "sizes, arity",
    [
        ({"a": 1}, 3),
        ({None: 4}, 3),
        ({"a": 1, "b": 1}, 3),
        ({"a": 17, "b": 1, "c": 2}, 2),
    ],
)
def test_small_trees_match_reference(spark, sizes, arity):
    rows = corpus(sizes)
    manifest_df = build_manifest(table(spark, rows), FIELDS, arity=arity)
    assert collect_sorted_rows(
        verify_rows(table(spark, rows), manifest_df, FIELDS)
    ) == compute_expected_rows(rows, arity)


def test_only_tampered_rows_fail_in_deep_unbalanced_tree(
    spark, as_at_scale, monkeypatch, tmp_path
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(merkle, "_LANE_LEAVES", 2)
    rows = corpus(
        {"\U0001f600": 2, "hot": 244, None: 27, "": 1, "Ａ": 10, "Z": 3, "a": 28}
    )
    rows[5]["text"] = "very long " * 300_000
    docs_df = with_conflicting_columns(table(spark, rows))
    build_manifest(docs_df, FIELDS).write.parquet(str(tmp_path / "manifest"))

    tampered_df = docs_df.withColumn("text", replace("text", lit("\n")))
    verification_df = verify_rows(
        tampered_df, spark.read.parquet(str(tmp_path / "manifest")), FIELDS
    )
    with settings(spark, {"spark.sql.cteRecursionRowLimit": "50"}):
        with losing_shuffle_output(spark, every_seconds=0.7, times=2):
            actual = collect_sorted_rows(verification_df)

    def remove_newlines(row):
        return {**row, "text": row["text"] and row["text"].replace("\n", "")}

    assert actual == compute_expected_rows(rows, alter=remove_newlines)
    assert {row[-1] for row in actual} == {True, False}
    assert (
        "UnionLoop" in verification_df._jdf.queryExecution().executedPlan().toString()
    )


def test_handles_duplicate_null_and_unknown_ids(spark):
    first, second, third = corpus({"a": 3})
    rows = [
        first,
        first,
        {**second, "doc_id": first["doc_id"]},
        {**third, "doc_id": None},
    ]
    manifest_df = build_manifest(table(spark, rows), FIELDS)
    assert manifest_df.filter("level = 0").count() == 4

    verification_df = verify_rows(
        table(spark, [*rows, {**first, "doc_id": 9999}]), manifest_df, FIELDS
    )
    [root] = {row[3] for row in compute_expected_rows(rows)}
    unknown_row, *known_rows = sorted(
        verification_df.collect(), key=lambda row: row.verified
    )
    assert unknown_row == (9999, None, None, root, None, None, False)
    assert sorted(row.leaf for row in known_rows) == sorted(
        hash_leaf(row, FIELDS) for row in rows
    )
    assert {(row.folded_root, row.verified) for row in known_rows} == {(root, True)}


def test_empty_input_builds_empty_manifest_that_verifies_no_rows(spark):
    manifest_df = build_manifest(table(spark, []), FIELDS)
    assert (
        manifest_df.isEmpty()
        and verify_rows(table(spark, []), manifest_df, FIELDS).isEmpty()
    )
    [row] = verify_rows(table(spark, corpus({"a": 1})), manifest_df, FIELDS).collect()
    assert row.verified is False and row.root is None
