"""Tests that token counts over chunked texts match the reference tokenizers on full texts."""

import random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from daybook.llm import queries
from daybook.llm.batches import split_by_bytes
from daybook.llm.pieces import PieceCache, split_texts, tokenizer_file
from daybook.llm.token_counts import count_tokens
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_preserves_conflicting_columns,
    documents,
    collect_ordered_column,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import to_multiset

TEXTS = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text(random.Random(0), 50_000)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_counts_are_independent_of_batch_boundaries(spark, name):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    counts_df = count_tokens(
        documents(spark, TEXTS), tokenizer_file(name), batch_bytes=997
    )
    assert to_multiset(counts_df.drop("text")) == to_multiset(
        (
            doc_id,
            len(tokenizer.encode(text, add_special_tokens=False)),
            len(text.encode()),
        )
        for doc_id, text in enumerate(text or "" for text in TEXTS)
    )


def test_counts_match_sentencepiece_model(spark):
    path = tokenizer_file("piece_bpe_32k.model")
    expected = SentencePieceProcessor(model_file=path).encode(
        [text or "" for text in TEXTS]
    )
    counts_df = count_tokens(documents(spark, TEXTS), path)
    assert collect_ordered_column(counts_df, "n_tokens") == [
        len(ids) for ids in expected
    ]


def test_preserves_extra_columns_and_handles_empty_input(spark):
    path = tokenizer_file("byte_bpe_50k.json")
    docs_df = with_conflicting_columns(documents(spark, ["some text"]))
    assert_preserves_conflicting_columns(count_tokens(docs_df, path))
    assert count_tokens(documents(spark, []), path).collect() == []


def test_token_limit_is_inclusive(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path, [(1, " a" * 512, "s"), (2, " a" * 513, "s"), (3, None, "s")]
    )
    counts_df = queries.token_counts(spark, data_dir)
    assert to_multiset(counts_df) == to_multiset(
        [(1, 1024, 512, False), (2, 1026, 513, True), (3, 0, 0, False)]
    )
    assert [dtype for _, dtype in counts_df.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "boolean",
    ]


@given(st.lists(st.text("ab .\n\u00a0é", max_size=30), max_size=8), st.integers(1, 40))
def test_batching_and_splitting_are_lossless(texts, max_bytes):
    reconstructed = []
    for batch in split_by_bytes([pa.array(texts, pa.string())], max_bytes):
        batch_texts = [""] * len(batch)
        for pieces, offsets in split_texts(batch, b" \n.", max_bytes):
            for row in range(len(batch)):
                batch_texts[row] += "".join(
                    pieces[offsets[row] : offsets[row + 1]].to_pylist()
                )
        reconstructed += batch_texts
    assert reconstructed == texts


def test_full_cache_recomputes_uncached_pieces_correctly():
    cache_misses = []

    def compute_lengths(pieces):
        cache_misses.extend(pieces)
        return pa.array([len(piece) for piece in pieces], pa.int32())

    cache = PieceCache(compute_lengths, max_bytes=200)
    for size in [*range(1, 30), *range(1, 30)]:
        pieces = pa.array(["first", "x" * size, "first"], pa.large_string())
        assert cache(pieces).to_pylist() == [5, size, 5]
    assert cache_misses.count("first") == 1 and cache_misses.count("x" * 20) == 2
