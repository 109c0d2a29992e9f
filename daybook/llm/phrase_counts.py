"""Exact counts of all frequent phrases (n-grams), using counting quotient filters.

Texts are tokenized once and stored in shards, each dictionary-encoded with its own vocabulary.
Words that are frequent across the corpus get global ids, and each shard receives the ids for its
vocabulary. A phrase containing any other word cannot be frequent. Each shard counts its phrases
into filters, which are merged over as many rounds as needed to bound the input size of each task.

A phrase takes one slot per filter regardless of its frequency, and keys are uniformly distributed,
so neither a very common phrase nor a large language causes task skew. Nothing is broadcast.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daybook.llm.batches import (
    as_binary,
    split_by_bytes,
    flat_bytes,
    release_memory,
    set_default_arrow_batch_size,
)
from daybook.llm.quotient_filter import (
    FILTER_SCHEMA,
    KeyCodec,
    QuotientFilter,
    KeyCounts,
    count_keys,
    merge,
    pack_bits,
    pack_flags,
    build_filters,
    unpack_bits,
    unpack_flags,
)
from daybook.operators.ordering import number_rows
from daybook.sources.workspace import Stage

# Piece delimiters are boundaries that no phrase can cross. Word delimiters only separate words.
_PIECE_DELIMITERS = b".,;:!?\n\v\f\r"
_WORD_DELIMITERS = b" \t"

_KEY_BATCH_SIZE = 1 << 15

_SHARD_SCHEMA = (
    "words array<struct<lang: string, word: string, count: long>>, n_words long, n_tokens long, "
    "tokens binary, opens_piece binary"
)
_FILTER_ROW_SCHEMA = f"n_ids int, origin long, {FILTER_SCHEMA}"


class CountingConfig(NamedTuple):
    """Partitioning settings for phrase counting. They do not affect the resulting counts.

    A shard holds about ``shard_tokens`` words, and a task merges about ``merge_slots`` slots. Each
    merge round splits a filter into at most ``2 ** fan_out_bits`` partitions.
    """

    shard_tokens: int = 4_000_000
    merge_slots: int = 2_000_000
    fan_out_bits: int = 8


class PhraseCounts(NamedTuple):
    """Frequent words, frequent phrases and per-language token totals.

    ``words`` has ``word_id``, ``lang`` and ``word``. ``phrases`` has the ``ids`` of one or more
    words and the phrase's ``count``. ``totals`` has each ``lang`` and its total token count ``n``.
    """

    words: DataFrame
    phrases: DataFrame
    totals: DataFrame


def count_phrases(
    texts: DataFrame,
    max_words: int,
    min_count: int,
    config: CountingConfig,
    stage: Stage,
) -> PhraseCounts:
    """Count the frequent phrases in rows of ``lang`` and ``text``, neither of which may be null."""
    shards = stage(_split_into_shards(texts, config.shard_tokens))
    shard_vocab = shards.select("origin", posexplode("words")).select(
        "origin", "pos", "col.*"
    )
    word_counts = stage(
        shard_vocab.groupBy("lang", "word").agg(F.sum("count").alias("count"))
    )
    frequent_words = number_rows(
        word_counts.where(col("count") >= min_count), ["lang", "word"]
    )
    words = stage(frequent_words.withColumnRenamed("line_no", "word_id"))
    n_words, n_tokens = words.agg(count("*"), F.sum("count")).first()

    id_bits = max(n_words.bit_length(), 1)
    final_bits = ((n_tokens or 0) // config.merge_slots).bit_length()
    partition_bits = [
        *range(config.fan_out_bits, final_bits, config.fan_out_bits),
        final_bits,
    ]
    global_ids = shard_vocab.join(
        words.drop("count").hint("shuffle_hash"), ["lang", "word"]
    )
    codecs = [KeyCodec(n_ids, id_bits) for n_ids in range(2, max_words + 1)]
    filters = _build_shard_filters(
        shards.drop("words"), global_ids, codecs, partition_bits[0]
    )
    for bits, next_bits in zip(partition_bits, partition_bits[1:]):
        filters = _merge_and_split(
            filters, id_bits, 2 ** (final_bits - bits), next_bits
        )

    unigrams = words.select(array("word_id").alias("ids"), "count")
    return PhraseCounts(
        words.drop("count"),
        stage(_frequent_phrases(filters, id_bits, min_count)).union(unigrams),
        stage(word_counts.groupBy("lang").agg(F.sum("count").alias("n"))),
    )


def _split_into_shards(texts: DataFrame, shard_tokens: int) -> DataFrame:
    """Return one row per shard, with its vocabulary ``words`` and ``tokens`` as indices into it."""

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            langs = batch["lang"]
            for chunk in split_by_bytes([batch["text"]]):
                buffer.append(_split_words(chunk, langs[: len(chunk)]))
                langs = langs[len(chunk) :]
                if sum(map(len, buffer)) >= shard_tokens:
                    yield _build_shard(buffer)
                    buffer = []
        if any(map(len, buffer)):
            yield _build_shard(buffer)
        buffer.clear()
        release_memory()

    set_default_arrow_batch_size(texts.sparkSession)
    return texts.mapInArrow(build_shards, _SHARD_SCHEMA).withColumn(
        "origin", monotonically_increasing_id()
    )


def _split_words(texts: pa.Array, langs: pa.Array) -> pa.Table:
    """Tokenize texts into rows of ``word`` (ASCII-lowercased), ``lang`` and ``opens_piece``."""
    data, offsets = flat_bytes(pc.ascii_lower(texts))
    ends_piece, ends_word = (
        np.isin(range(256), list(delims))[data]
        for delims in (_PIECE_DELIMITERS, _WORD_DELIMITERS)
    )
    in_word = ~(ends_piece | ends_word)
    prev_in_word = np.append(False, in_word)
    prev_in_word[offsets] = False
    is_start = in_word & ~prev_in_word[:-1]
    starts = np.flatnonzero(is_start)
    word_bytes = data[in_word]

    opens_piece = np.zeros(len(starts) + 1, bool)
    opens_piece[
        np.searchsorted(starts, np.append(offsets, np.flatnonzero(ends_piece)))
    ] = True
    row_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))
    )
    words = as_binary(
        word_bytes, np.append(np.flatnonzero(is_start[in_word]), len(word_bytes))
    )
    columns = [
        words.dictionary_encode(),
        langs.dictionary_encode().take(row_indices),
        opens_piece[:-1],
    ]
    return pa.table(columns, ["word", "lang", "opens_piece"])


def _build_shard(token_tables: Sequence[pa.Table]) -> pa.RecordBatch:
    tokens = pa.concat_tables(token_tables).combine_chunks()
    words = tokens["word"].chunk(0)
    langs = tokens["lang"].chunk(0)
    n_langs = np.int64(len(langs.dictionary))
    composite_keys = words.indices.to_numpy() * n_langs
    composite_keys += langs.indices.to_numpy()
    encoded = pa.array(composite_keys).dictionary_encode()
    local_ids, (word_indices, lang_indices) = encoded.indices.to_numpy(), divmod(
        encoded.dictionary.to_numpy(), n_langs
    )

    word_strings = words.dictionary.take(word_indices).cast(pa.string())
    columns = [
        langs.dictionary.take(lang_indices).cast(pa.string()),
        word_strings,
        np.bincount(local_ids),
    ]
    vocab = pa.StructArray.from_arrays(columns, ["lang", "word", "count"])
    return pa.record_batch(
        {
            "words": pa.ListArray.from_arrays([0, len(vocab)], vocab),
            "n_words": [len(vocab)],
            "n_tokens": [len(local_ids)],
            "tokens": [pack_bits(local_ids, len(vocab).bit_length())],
            "opens_piece": [pack_flags(tokens["opens_piece"].to_numpy())],
        }
    )


def _build_shard_filters(
    shards: DataFrame,
    global_ids: DataFrame,
    codecs: Sequence[KeyCodec],
    partition_bits: int,
) -> DataFrame:
    """Count each shard's phrases of frequent words into one filter per length and partition."""
    schema = to_arrow_schema(StructType.fromDDL(_FILTER_ROW_SCHEMA))

    def count_shard_phrases(shard_table: pa.Table, id_mapping: pa.Table) -> pa.Table:
        [shard] = shard_table.to_pylist()
        word_ids = np.zeros(
            shard["n_words"], np.min_scalar_type(2 ** codecs[0].id_bits - 1)
        )
        word_ids[id_mapping["pos"].to_numpy()] = id_mapping["word_id"].to_numpy()
        n_tokens = shard["n_tokens"]
        ids = word_ids[
            unpack_bits(shard["tokens"], len(word_ids).bit_length(), n_tokens)
        ]
        extends_phrase = np.append(
            (ids > 0) & ~unpack_flags(shard["opens_piece"], n_tokens), False
        )

        starts, rows = np.flatnonzero(ids), []
        for codec in codecs:
            starts = starts[extends_phrase[starts + codec.n_ids - 1]]
            rows += _to_filter_rows(
                _tally_phrases(ids, starts, codec),
                codec,
                shard["origin"],
                partition_bits,
            )
        return pa.Table.from_pylist(rows, schema)

    ids_by_shard = global_ids.select(
        col("origin").alias("shard"), "pos", "word_id"
    ).groupBy("shard")
    return (
        shards.groupBy("origin")
        .cogroup(ids_by_shard)
        .applyInArrow(count_shard_phrases, _FILTER_ROW_SCHEMA)
    )


def _tally_phrases(ids: np.ndarray, starts: np.ndarray, codec: KeyCodec) -> KeyCounts:
    """Count the phrases at ``starts``, encoding their keys in batches that fit the CPU cache."""
    batches = np.array_split(starts, len(starts) // _KEY_BATCH_SIZE + 1)
    word_offsets = np.arange(codec.n_ids)[:, None]
    return count_keys(
        np.hstack([codec.to_keys(ids[batch + word_offsets]) for batch in batches])
    )


def _merge_and_split(
    filters: DataFrame, id_bits: int, n_tasks: int, partition_bits: int
) -> DataFrame:
    """Merge each partition's filters in ``n_tasks`` tasks and split them into finer partitions."""
    schema = to_arrow_schema(StructType.fromDDL(_FILTER_ROW_SCHEMA))

    def merge_group(group: pa.Table) -> pa.Table:
        rows = _to_filter_rows(
            *_merge_filter_group(group, id_bits),
            group["origin"][0].as_py(),
            partition_bits,
        )
        return pa.Table.from_pylist(rows, schema)

    salted = filters.withColumn("origin", pmod(xxhash64("origin"), lit(n_tasks)))
    return salted.groupBy("n_ids", "part", "origin").applyInArrow(
        merge_group, _FILTER_ROW_SCHEMA
    )


def _frequent_phrases(filters: DataFrame, id_bits: int, min_count: int) -> DataFrame:
    """Merge all filters in each partition and decode the frequent keys into word ids."""

    def decode_frequent(group: pa.Table) -> pa.Table:
        (keys, counts), codec = _merge_filter_group(group, id_bits)
        ids = codec.to_ids(keys[:, counts >= min_count])
        phrases = pa.ListArray.from_arrays(
            np.arange(len(ids) + 1) * codec.n_ids, ids.ravel()
        )
        return pa.table({"ids": phrases, "count": counts[counts >= min_count]})

    return filters.groupBy("n_ids", "part").applyInArrow(
        decode_frequent, "ids array<long>, count long"
    )


def _to_filter_rows(
    key_counts: KeyCounts, codec: KeyCodec, origin: int, partition_bits: int
) -> list[dict]:
    filters = build_filters(key_counts, codec.widths, partition_bits)
    return [{"n_ids": codec.n_ids, "origin": origin, **qf._asdict()} for qf in filters]


def _merge_filter_group(group: pa.Table, id_bits: int) -> tuple[KeyCounts, KeyCodec]:
    codec = KeyCodec(group["n_ids"][0].as_py(), id_bits)
    filters = [
        QuotientFilter(**row)
        for row in group.select(QuotientFilter._fields).to_pylist()
    ]
    return merge(filters, codec.widths), codec
