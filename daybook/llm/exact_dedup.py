"""Exact deduplication by progressive candidate filtering, using only built-in functions.

Texts are grouped by length, then by prefix hash. Only texts that share both with another row are
candidates to be normalised and hashed in full.

Shuffling a text costs more than hashing it, so the candidate keys are broadcast as a fixed-size
bitmap (a single-hash Bloom filter). A false positive costs an extra hash but does not affect the
result.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    isnull,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sha2,
    shiftright,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from daybook.llm.frames import column, join_lookup, pack, clean_text_column, unpack
from daybook.sources.workspace import freeze, staging


class ExactDedupConfig(NamedTuple):
    """Tuning options for candidate filtering. They do not affect the result.

    The prefix hash covers ``prefix_length`` characters. The Bloom filter is broadcast as at most
    ``sieve_words`` rows of 64 bits.
    """

    prefix_length: int = 256
    sieve_words: int = 1 << 20


def unchanged(text: Column) -> Column:
    """Return the text without normalising it, so that only identical texts match."""
    return text


def exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    normalise: Callable[[Column], Column] = unchanged,
    config: ExactDedupConfig = ExactDedupConfig(),
) -> DataFrame:
    """Group rows whose full texts are equal after normalisation, without shuffling the text.

    Returns every row without its text, and with ``keep_id`` (the largest id in its group),
    ``group_size`` and ``kept`` (whether ``keep_id`` is its own id). ``normalise`` must map each
    character to one of the same byte length, as ``frames.ascii_lower`` does.

    Null text is treated as empty. A row with a null id counts towards its group, and is kept only
    if all ids in the group are null. Identical rows are each counted, and are kept or dropped
    together. A very long text needs a few times its size in task memory. Empty input gives empty
    output.
    """
    other_columns = struct(*[column(name) for name in docs.columns if name != text])
    df = docs.select(other_columns, column(id_column), clean_text_column(text)).toDF(
        "row", "id", "text"
    )
    hashed = _with_digest(df, normalise, config).drop("text")
    hashed = freeze(hashed.withColumn("serial", monotonically_increasing_id()))

    candidates = hashed.filter(col("digest").isNotNull())
    groups = candidates.groupBy("digest").agg(
        F.max("id").alias("last"), count("*").alias("size")
    )
    grouped = join_lookup(
        candidates, freeze(groups.filter("size > 1")), ["digest"], "left", "serial"
    )
    all_rows = grouped.unionByName(
        hashed.filter(isnull("digest")), allowMissingColumns=True
    )
    keep_id = coalesce("last", "id")
    return unpack(
        all_rows,
        keep_id=keep_id,
        group_size=coalesce("size", lit(1)),
        kept=col("id").eqNullSafe(keep_id),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    normalise: Callable[[Column], Column] = unchanged,
    config: ExactDedupConfig = ExactDedupConfig(),
) -> DataFrame:
    """Deduplicate, keeping one unchanged row with the largest id per ``exact_duplicates`` group.

    Rows ruled out by the Bloom filter are not shuffled; of the rest, one row per group and
    partition is. Null, empty and very long texts and empty input are handled as in
    ``exact_duplicates``.
    """
    hashed = _with_digest(
        pack(docs, id=column(id_column), text=clean_text_column(text)),
        normalise,
        config,
    )
    max_id_row = max_by("row", struct("id", xxhash64(col("row").cast("string"))))
    deduplicated = (
        hashed.dropna(subset="digest").groupBy("digest").agg(max_id_row).drop("digest")
    )
    return unpack(hashed.filter(isnull("digest")).select("row").union(deduplicated))


def _with_digest(
    df: DataFrame, normalise: Callable[[Column], Column], config: ExactDedupConfig
) -> DataFrame:
    """Add ``digest``: the normalised text's SHA-256 for duplicate candidates, otherwise null."""
    text = col("text")
    prefix_hash = xxhash64(normalise(substring(text, 1, config.prefix_length)))
    with_signature = df.withColumns(
        {"length": octet_length(text), "prefix": prefix_hash}
    )

    key_hash = xxhash64("length", "prefix")
    word_index = pmod(shiftright(key_hash, 6), lit(config.sieve_words)).alias("word")
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(key_hash, 64).cast("int")
    )
    with staging(df.sparkSession) as stage:
        row_id = monotonically_increasing_id().alias("serial")
        signatures = stage(with_signature.select("length", "prefix", row_id))
        duplicate_lengths = stage(_duplicate_keys(signatures, "length"))
        length_matches = join_lookup(
            signatures, duplicate_lengths, ["length"], "semi", "serial"
        )
        candidate_keys = _duplicate_keys(length_matches, "length", "prefix")
        bitmap = freeze(
            candidate_keys.groupBy(word_index).agg(bit_or(bit_mask).alias("bits"))
        )

    is_candidate = col("bits").bitwiseAND(bit_mask) != 0
    digest = when(is_candidate, unhex(sha2(normalise(text), 256))).alias("digest")
    joined = with_signature.select("*", word_index).join(
        broadcast(bitmap), "word", "left"
    )
    return joined.select(*df.columns, digest)


def _duplicate_keys(signatures: DataFrame, *keys: str) -> DataFrame:
    return signatures.groupBy(*keys).count().filter("count > 1").select(*keys)
