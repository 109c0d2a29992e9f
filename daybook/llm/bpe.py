"""Byte-pair encoding and decoding, with merges vectorised across words in numpy.

The tokenizer is a byte-level BPE in the ``.json`` format of the tokenizers library. That library
parses the file and normalises and pre-tokenizes each distinct piece of text, so its Unicode
tables apply. Merging and decoding are implemented here.
"""

import json
import re
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from daybook.llm.batches import add_columns, as_binary, flat_bytes, sizes_to_offsets
from daybook.llm.frames import column, clean_text_column
from daybook.llm.pieces import PieceCache, split_texts, find_safe_delimiters

# A task's working memory is about ten times the sum of these sizes. Neither affects results.
_BATCH_BYTES = 2 << 20
_CACHE_BYTES = 8 << 20

_NO_MERGE = np.iinfo(np.int32).max

# During merging, added tokens are single-character placeholders above the byte-level alphabet.
_FIRST_PLACEHOLDER_ID = 0x200


def encode(
    docs: DataFrame, tokenizer_path: str, text: str = "text", packed: bool = False
) -> DataFrame:
    """Tokenize each text in full, adding ``token_ids`` and ``n_tokens`` without a shuffle.

    The ids are an array, or if ``packed`` a binary of little-endian unsigned 32-bit integers. No
    special tokens are added, and nothing is truncated or padded; a special token that appears in
    the text is encoded as its id. Null or empty text yields no ids. Duplicate rows are each
    encoded, and empty input gives empty output. Raises ``ValueError`` for unsupported tokenizers.
    """
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")
    model_bc = docs.sparkSession.sparkContext.broadcast(
        tuple(_read_model(tokenizer_json))
    )

    def encode_partition(batches: Iterator[pa.Array]) -> Iterator[list]:
        for ids, offsets in _encode_batches(batches, _Model(*model_bc.value)):
            if packed:
                yield [as_binary(ids, offsets), np.diff(offsets)]
            else:
                yield [pa.LargeListArray.from_arrays(offsets, ids), np.diff(offsets)]

    schema = f"token_ids {'binary' if packed else 'array<int>'}, n_tokens long"
    return add_columns(
        docs, clean_text_column(text), schema, encode_partition, _BATCH_BYTES
    )


def decode(
    df: DataFrame, tokenizer_path: str, token_ids: str = "token_ids"
) -> DataFrame:
    """Decode an array or packed binary of ids into a ``decoded`` column, keeping special tokens.

    As in the tokenizers library, a byte-level decoder restores the bytes, and a tokenizer without
    a decoder joins its tokens with spaces. Null and unknown ids are skipped, and a null or empty
    list decodes to an empty string.
    """
    token_bytes = _read_token_bytes(Path(tokenizer_path).read_text("utf-8"))
    token_bytes_bc = df.sparkSession.sparkContext.broadcast(token_bytes)
    packed = df.select(column(token_ids)).dtypes[0][1] == "binary"

    def decode_partition(batches: Iterator[pa.Array]) -> Iterator[list]:
        for ids, offsets in map(_unpack_ids if packed else _flatten_ids, batches):
            yield [_decode_ids(ids, offsets, *token_bytes_bc.value)]

    ids = column(token_ids) if packed else column(token_ids).cast("array<long>")
    decoded = add_columns(df, ids, "decoded binary", decode_partition)
    return decoded.withColumn("decoded", clean_text_column("decoded"))


def round_trip(docs: DataFrame, tokenizer_path: str, text: str = "text") -> DataFrame:
    """``encode`` to packed ids and ``decode`` them, using a single Python process per task.

    Adds ``token_ids``, ``n_tokens`` and ``decoded``. Null text is treated as empty, and long text
    is not truncated. Duplicate rows are each encoded, and empty input gives empty output.
    """
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")
    model_bc = docs.sparkSession.sparkContext.broadcast(
        tuple(_read_model(tokenizer_json))
    )
    token_bytes_bc = docs.sparkSession.sparkContext.broadcast(
        _read_token_bytes(tokenizer_json)
    )

    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[list]:
        for ids, offsets in _encode_batches(batches, _Model(*model_bc.value)):
            decoded = _decode_ids(ids, offsets, *token_bytes_bc.value)
            yield [as_binary(ids, offsets), np.diff(offsets), decoded]

    schema = "token_ids binary, n_tokens long, decoded binary"
    result = add_columns(
        docs, clean_text_column(text), schema, encode_and_decode, _BATCH_BYTES
    )
    return result.withColumn("decoded", clean_text_column("decoded"))


class _Model(NamedTuple):
    """Tokenizer data broadcast to the encoding tasks."""

    splitter: str  # tokenizer JSON without the vocabulary
    marks: bytes  # delimiters before which a text can safely be split
    added_tokens: list[str]
    inner_ids: (
        np.ndarray
    )  # token ids of non-final characters of a word, indexed by code point
    final_ids: np.ndarray  # token ids of word-final characters, indexed by code point
    pair_keys: np.ndarray  # sorted keys of the mergeable pairs, followed by a sentinel
    pair_ranks: np.ndarray  # merge rank of each key
    merged_ids: np.ndarray  # ids of the merged tokens, indexed by rank
    longest_token: int


class _PieceEncoder:
    """Encodes pieces of text as lists of token ids."""

    def __init__(self, model: _Model):
        splitter = Tokenizer.from_str(model.splitter)
        self._model = model
        self._normalise = (
            splitter.normalizer.normalize_str if splitter.normalizer else str
        )
        self._split = splitter.pre_tokenizer.pre_tokenize_str
        self._stand_ins = {
            t: chr(c) for c, t in enumerate(model.added_tokens, _FIRST_PLACEHOLDER_ID)
        }
        longest_first = sorted(model.added_tokens, key=len, reverse=True)
        self._added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def __call__(self, pieces: list[str]) -> pa.Array:
        words, word_offsets = [], [0]
        for piece in pieces:
            for part in self._added.split(piece):
                if part in self._stand_ins:
                    words.append(self._stand_ins[part])
                elif part:
                    words += [word for word, _ in self._split(self._normalise(part))]
            word_offsets.append(len(words))

        lengths = np.fromiter(map(len, words), np.int64, len(words))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        symbols = self._model.inner_ids[code_points]
        word_ends = np.cumsum(lengths) - 1
        symbols[word_ends] = self._model.final_ids[code_points[word_ends]]
        ids, id_offsets = _merge_words(self._model, symbols, lengths)
        return pa.LargeListArray.from_arrays(id_offsets[word_offsets], ids)


def _encode_batches(
    batches: Iterator[pa.Array], model: _Model
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the flattened token ids and per-text offsets for each batch of texts."""
    cached_encoder = PieceCache(_PieceEncoder(model), _CACHE_BYTES)
    for texts in batches:
        id_chunks = [np.zeros(0, np.int32)]
        id_offsets = np.zeros(len(texts) + 1, np.int64)
        for pieces, offsets in split_texts(texts, model.marks, _BATCH_BYTES):
            encoded = cached_encoder(pieces)
            id_chunks.append(encoded.values.to_numpy())
            id_offsets += encoded.offsets.to_numpy()[offsets]
        yield np.concatenate(id_chunks, dtype="<i4"), id_offsets


def _decode_ids(
    ids: np.ndarray, offsets: np.ndarray, token_bytes: pa.Array, separator: bytes
) -> pa.Array:
    """Decode each id sequence to bytes. Unknown ids map to the trailing null in ``token_bytes``."""
    tokens = token_bytes.take(np.minimum(ids, len(token_bytes) - 1))
    if tokens.null_count:
        offsets = sizes_to_offsets(np.asarray(tokens.is_valid()))[offsets]
        tokens = tokens.drop_null()
    return pc.binary_join(pa.LargeListArray.from_arrays(offsets, tokens), separator)


def _merge_words(
    model: _Model, symbols: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Apply BPE merges to a flat array of words and return the token ids and per-word offsets.

    Each iteration merges the lowest-ranked pairs of every word, looks up only the pairs that
    changed, and removes finished words from the working set.
    """
    word_ids = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    ranks = _ranks_at(model, symbols, word_ids, np.arange(len(symbols)))
    done_symbols = [symbols[:0]]
    done_word_ids = [word_ids[:0]]
    while len(symbols):
        merge_positions = _select_merge_positions(ranks, word_ids, model.longest_token)
        symbols[merge_positions] = model.merged_ids[ranks[merge_positions]]
        is_stale = np.zeros(len(symbols), bool)
        is_stale[merge_positions] = is_stale[merge_positions - 1] = True

        is_merging = np.zeros(len(lengths), bool)
        is_merging[word_ids[merge_positions]] = True
        is_active = is_merging[word_ids]
        done_symbols.append(symbols[~is_active])
        done_word_ids.append(word_ids[~is_active])
        is_active[merge_positions + 1] = False

        active = np.flatnonzero(is_active)
        symbols = symbols[active]
        word_ids = word_ids[active]
        ranks = ranks[active]
        changed = np.flatnonzero(is_stale[active])
        ranks[changed] = _ranks_at(model, symbols, word_ids, changed)

    word_ids = np.concatenate(done_word_ids)
    ids = np.concatenate(done_symbols)[np.argsort(word_ids, kind="stable")]
    return ids, sizes_to_offsets(np.bincount(word_ids, minlength=len(lengths)))


def _ranks_at(
    model: _Model, symbols: np.ndarray, word_ids: np.ndarray, pos: np.ndarray
) -> np.ndarray:
    """Look up the merge ranks of the pairs starting at ``pos`` by binary search over the keys."""
    next_pos = np.minimum(pos + 1, len(symbols) - 1)
    keys = _pair_key(symbols[pos], symbols[next_pos])
    idx = np.searchsorted(model.pair_keys, keys)
    can_merge = (
        (model.pair_keys[idx] == keys)
        & (word_ids[pos] == word_ids[next_pos])
        & (pos < next_pos)
    )
    return np.where(can_merge, model.pair_ranks[idx], _NO_MERGE)


def _select_merge_positions(
    ranks: np.ndarray, word_ids: np.ndarray, block_size: int
) -> np.ndarray:
    """Return the positions to merge next: each word's lowest-ranked pairs, left to right.

    A merge cannot affect a pair further away than the longest token. Long words are therefore
    split into blocks of that length (``block_size``), and every pair that ranks lowest in its own
    and the adjacent blocks is merged, which keeps the number of iterations low.
    """
    is_block_start = np.append(True, word_ids[1:] != word_ids[:-1])
    is_block_start[::block_size] = True
    starts = np.flatnonzero(is_block_start)
    block_min = np.minimum.reduceat(ranks, starts)
    same_word = word_ids[starts[1:]] == word_ids[starts[:-1]]
    local_min = np.minimum(block_min, _NO_MERGE - 1)
    np.minimum(local_min[1:], block_min[:-1], out=local_min[1:], where=same_word)
    np.minimum(local_min[:-1], block_min[1:], out=local_min[:-1], where=same_word)
    pos = np.flatnonzero(
        ranks == np.repeat(local_min, np.diff(starts, append=len(ranks)))
    )

    # Pairs overlap in a run of identical symbols, so merge alternate pairs from the run's start.
    run_start = np.maximum.accumulate(np.where(np.diff(pos, prepend=-2) == 1, 0, pos))
    return pos[
        ((pos - run_start) % 2 == 0) & (ranks[run_start - 1] != ranks[run_start])
    ]


def _pair_key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _read_model(tokenizer_json: str) -> _Model:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    config = json.loads(tokenizer.to_str())
    _validate_config(config)
    vocabulary = config["model"]["vocab"]
    suffix = config["model"]["end_of_word_suffix"] or ""

    merges = [
        [vocabulary[t] for t in (a, b, a + b)] for a, b in config["model"]["merges"]
    ]
    left, right, merged = np.array(merges, np.int32).reshape(-1, 3).T
    ranks = np.arange(len(merged), dtype=np.int32)
    creation_rank = np.full(max(vocabulary.values()) + 1, -1)
    np.maximum.at(creation_rank, merged, ranks)
    if np.any(np.maximum(creation_rank[left], creation_rank[right]) >= ranks):
        raise ValueError("A merge is listed before the merges that make its parts")
    keys = np.append(_pair_key(left, right), np.iinfo(np.int64).max)
    order = np.argsort(keys).astype(np.int32)

    added = {token["content"]: token["id"] for token in config["added_tokens"]}
    inner_ids, final_ids = (
        [
            *[vocabulary.get(chr(c) + end, -1) for c in range(_FIRST_PLACEHOLDER_ID)],
            *added.values(),
        ]
        for end in ("", suffix)
    )
    splitter_config = {
        **config,
        "added_tokens": [],
        "model": {"type": "BPE", "vocab": {}, "merges": []},
    }
    return _Model(
        splitter=json.dumps(splitter_config),
        marks=find_safe_delimiters(
            lambda s: tokenizer.encode(s, add_special_tokens=False).ids, list(added)
        ),
        added_tokens=list(added),
        inner_ids=np.array(inner_ids, np.int32),
        final_ids=np.array(final_ids, np.int32),
        pair_keys=keys[order],
        pair_ranks=order,
        merged_ids=merged.copy(),
        longest_token=max(map(len, vocabulary)),
    )


def _validate_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    if model["type"] != "BPE" or last_step.get("type") != "ByteLevel":
        raise ValueError("The tokenizer is not a byte-level BPE")
    unsupported = [
        o for o in ("dropout", "continuing_subword_prefix", "ignore_merges") if model[o]
    ]
    for option in ("single_word", "lstrip", "rstrip", "normalized"):
        if any(token[option] for token in config["added_tokens"]):
            unsupported.append(option)
    if unsupported:
        raise ValueError(f"Unsupported tokenizer options: {unsupported}")
    suffixes = ("", model["end_of_word_suffix"] or "")
    if any(
        byte + end not in model["vocab"]
        for byte in ByteLevel.alphabet()
        for end in suffixes
    ):
        raise ValueError("The vocabulary does not cover every byte")


def _read_token_bytes(tokenizer_json: str) -> tuple[pa.Array, bytes]:
    """Return the id-to-bytes lookup array, with a trailing null, and the token separator."""
    decoder = json.loads(tokenizer_json)["decoder"]
    if decoder and decoder["type"] != "ByteLevel":
        raise ValueError(f"Unsupported decoder: {decoder['type']}")

    # Byte-level alphabet: printable bytes map to themselves, the rest to code points from 256 up.
    printable = {c: ord(c) for c in ByteLevel.alphabet() if ord(c) < 256}
    non_printable = [byte for byte in range(256) if chr(byte) not in printable]
    char_to_byte = printable | {
        chr(code): byte for code, byte in enumerate(non_printable, 256)
    }

    vocabulary = Tokenizer.from_str(tokenizer_json).get_vocab()
    token_bytes = [None] * (max(vocabulary.values()) + 2)
    for token, token_id in vocabulary.items():
        is_bytes = decoder and all(c in char_to_byte for c in token)
        token_bytes[token_id] = (
            bytes(map(char_to_byte.get, token)) if is_bytes else token.encode()
        )
    return pa.array(token_bytes, pa.binary()), b"" if decoder else b" "


def _unpack_ids(batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flat_bytes(batch.fill_null(b""))
    if np.any(offsets % 4):
        raise ValueError("Packed ids must have four bytes each")
    return data.view("<u4"), offsets // 4


def _flatten_ids(batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    ids = batch.flatten().fill_null(-1).to_numpy().view(np.uint64)
    return ids, sizes_to_offsets(pc.list_value_length(batch).fill_null(0).to_numpy())
