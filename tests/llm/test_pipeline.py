"""Tests that each stage's output feeds the next. The toxic text and email address are synthetic."""

import random
import struct

import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from daybook.llm.pieces import tokenizer_file
from daybook.llm.queries import ENCODING_TOKENIZER, read_corpus
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
    split_words,
    write_corpus,
)
from tests.support import to_multiset


def test_pipeline_runs_end_to_end_and_reuses_output_on_rerun(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(0)
    clean_texts = dict(
        enumerate([generate_text(rng, 100) for _ in range(30)] + EDGE_CASE_TEXTS)
    )
    texts = {
        **clean_texts,
        100: f"you 1d10t, you moron {generate_text(rng, 50)}",
        101: clean_texts[0].upper(),
        102: f"{clean_texts[1]} and more",
        103: "ask jo@mail.example about it",
    }
    docs = [
        (doc_id, text, [None, "a", "b"][doc_id % 3]) for doc_id, text in texts.items()
    ]
    data_dir = write_corpus(tmp_path, docs + docs[2:4])
    output_dir = str(tmp_path / "out")
    tokenized = corpus_pipeline.run(spark, data_dir, output_dir).collect()

    [run_dir] = (tmp_path / "out").iterdir()
    stage_dfs = [
        read_corpus(spark, run_dir, name) for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.toArrow().schema == DOCUMENTS_SCHEMA for df in stage_dfs)
    non_toxic, deduplicated, redacted, mixed = (df.collect() for df in stage_dfs)
    assert sorted(row.doc_id for row in non_toxic) == sorted(
        [*clean_texts, 2, 3, 101, 102, 103]
    )
    assert sorted(row.doc_id for row in deduplicated) == [*clean_texts, 103]
    assert dict(row[:2] for row in redacted) == {
        **clean_texts,
        103: "ask [EMAIL] about it",
    }
    assert all(row.n_chars == len(row.text or "") for row in redacted + mixed)
    words_before, words_after = (
        sum(len(split_words(row.text)) for row in rows) for rows in (redacted, mixed)
    )
    assert abs(words_after - 1.5 * words_before) <= 1.5

    tokenizer = Tokenizer.from_file(tokenizer_file(ENCODING_TOKENIZER))
    assert to_multiset(
        (r.doc_id, *struct.unpack(f"<{r.n_tokens}I", r.token_ids)) for r in tokenized
    ) == to_multiset(
        (row.doc_id, *tokenizer.encode(row.text, add_special_tokens=False).ids)
        for row in mixed
    )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(n, None) for n, _ in corpus_pipeline.STAGES]
    )
    assert to_multiset(corpus_pipeline.run(spark, data_dir, output_dir)) == to_multiset(
        tokenized
    )


def test_pipeline_recomputes_when_input_or_config_changes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("mix", corpus_pipeline.mix_sources)]
    )

    def run_and_collect_texts(data_dir):
        mixed_df = corpus_pipeline.run(spark, data_dir, tmp_path / "out")
        return sorted(row.text for row in mixed_df.collect())

    assert run_and_collect_texts(write_corpus(tmp_path, [(1, "a b", "s")])) == [
        "a",
        "a b",
    ]
    assert run_and_collect_texts(write_corpus(tmp_path, [(1, "cc dd", "s")])) == [
        "cc",
        "cc dd",
    ]
    single_epoch_mix = corpus_pipeline.SOURCE_MIX._replace(volume=1)
    monkeypatch.setattr(corpus_pipeline, "SOURCE_MIX", single_epoch_mix)
    assert run_and_collect_texts(tmp_path) == ["cc dd"]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_preserves_extra_columns(
    spark, tmp_path, name, stage
):
    rng = random.Random(1)
    texts = [
        f"{generate_text(rng, 30)}{' zork zork' * (doc_id < 20)}"
        for doc_id in range(60)
    ]
    texts += [*EDGE_CASE_TEXTS, generate_text(rng, 150_000)]
    rows = [
        (doc_id, text, [None, "a"][doc_id % 2]) for doc_id, text in enumerate(texts)
    ]
    rows += [rows[30], (31, "tied on its id", "a"), (None, "without an id", "a")]
    data_dir = write_corpus(
        tmp_path, rows, [(doc_id, 1, int(doc_id < 20)) for doc_id in range(60)]
    )
    docs_df = with_conflicting_columns(
        read_corpus(spark, data_dir, "documents").drop("n_chars")
    )
    docs_df = docs_df.withColumns(
        {"decoded": lit("mine"), "lang": lit(None).cast("string")}
    )

    result_df = stage(spark, docs_df, data_dir).checkpoint()
    assert_preserves_conflicting_columns(result_df)
    assert result_df.first().decoded == "mine" and (
        name == "bpe" or result_df.columns == docs_df.columns
    )
    if name == "source_mix":
        sampled_words = sum(len(split_words(row.text)) for row in result_df.collect())
        assert (
            abs(sampled_words - 1.5 * sum(len(split_words(row[1])) for row in rows))
            <= 2
        )
    else:
        dropped_ids = {"toxicity": range(20), "near_duplicates": [30, 31]}.get(name, [])
        assert to_multiset(result_df.select("doc_id")) + to_multiset(
            zip(dropped_ids)
        ) == to_multiset(row[:1] for row in rows)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []
