"""Test BPE encoding and decoding against the ``tokenizers`` library."""

import hashlib
import json
import random
import struct
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from daybook.llm import queries
from daybook.llm.bpe import decode, encode, round_trip
from daybook.llm.pieces import tokenizer_file
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_preserves_conflicting_columns,
    documents,
    collect_ordered_column,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, get_sample_data_dir

WORD_ENDS = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"


def generate_random_texts(count):
    rng = random.Random(0)
    fragments = [
        *" \n\t.,!?'sa1Z=-\u0301Σé\u00a0\u2003\u3000",
        "  ",
        "'ll",
        "<|endoftext|>",
    ]

    def sample_fragment():
        return (
            rng.choice(fragments) if rng.random() < 0.9 else chr(rng.randrange(0xD800))
        )

    return [
        "".join(sample_fragment() for _ in range(rng.randrange(60)))
        for _ in range(count)
    ]


def generate_long_words():
    rng = random.Random(1)
    letter_runs = "".join(rng.choice("aeho") * rng.randint(1, 150) for _ in range(400))
    punctuation_runs = "".join(
        rng.choice("=-._*") * rng.randint(1, 400) for _ in range(200)
    )
    return [letter_runs, punctuation_runs, generate_text(rng, 30_000).replace(" ", "")]


@pytest.mark.parametrize("name", [WORD_ENDS, BYTE_LEVEL])
def test_encode_and_decode_match_reference_tokenizer(spark, name):
    path = tokenizer_file(name)
    texts = EDGE_CASE_TEXTS * 2 + generate_random_texts(3000) + generate_long_words()
    tokenizer = Tokenizer.from_file(path)
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    rows = sorted(decode(encode(documents(spark, texts), path), path).collect())
    assert [row.token_ids for row in rows] == expected
    assert [row.n_tokens for row in rows] == [len(ids) for ids in expected]
    assert [row.decoded for row in rows] == tokenizer.decode_batch(expected, False)


def test_packed_round_trip_preserves_text_larger_than_batch(spark):
    path = tokenizer_file(BYTE_LEVEL)
    text = (generate_text(random.Random(2), 2000) + " é\n") * 900
    assert len(text) > 9_000_000
    docs = documents(spark, ["before", text, "", "after"]).coalesce(1)
    for result in (
        decode(encode(docs, path, packed=True), path),
        round_trip(docs, path),
    ):
        assert (
            result.filter("decoded = text AND length(token_ids) = 4 * n_tokens").count()
            == 4
        )


def test_decode_handles_nulls_unknown_ids_and_invalid_utf8(spark):
    path = tokenizer_file(BYTE_LEVEL)
    id_lists = [None, [], [64, None, -1, 10**6, 65], [127, 64, 158]]
    df = spark.createDataFrame(
        list(enumerate(id_lists)), "doc_id long, token_ids array<int>"
    )
    lossy_text = Tokenizer.from_file(path).decode(id_lists[-1])
    assert collect_ordered_column(decode(df, path), "decoded") == [
        "",
        "",
        "ab",
        lossy_text,
    ]


def test_preserves_other_columns_and_handles_empty_input(spark):
    path = tokenizer_file(WORD_ENDS)
    docs = with_conflicting_columns(documents(spark, ["some text"]))
    assert_preserves_conflicting_columns(decode(encode(encode(docs, path), path), path))
    assert_preserves_conflicting_columns(round_trip(docs, path))
    assert decode(encode(documents(spark, []), path), path).collect() == []
    assert round_trip(documents(spark, []), path).collect() == []


def test_rejects_unsupported_tokenizer(spark, tmp_path):
    config = json.loads(Path(tokenizer_file(BYTE_LEVEL)).read_text("utf-8"))
    unsupported_path = tmp_path / "other.json"
    unsupported_path.write_text(
        json.dumps({**config, "pre_tokenizer": {"type": "Whitespace"}})
    )
    with pytest.raises(ValueError, match="byte-level"):
        encode(documents(spark, ["x"]), str(unsupported_path))


def test_sample_corpus_digests_match_reference_tokenizer(spark):
    data_dir = get_sample_data_dir("sf0.001")
    tokenizer = Tokenizer.from_file(tokenizer_file(WORD_ENDS))

    def build_expected_row(row):
        ids = tokenizer.encode(row.text, add_special_tokens=False).ids
        payloads = [
            struct.pack(f"<{len(ids)}I", *ids),
            tokenizer.decode(ids, False).encode(),
        ]
        return (
            row.doc_id,
            len(ids),
            *[hashlib.sha256(data).hexdigest() for data in payloads],
        )

    docs = queries.read_corpus(spark, data_dir, "documents").collect()
    assert to_multiset(queries.bpe_round_trip(spark, data_dir)) == to_multiset(
        map(build_expected_row, docs)
    )
