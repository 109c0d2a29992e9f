"""Collocation mining: find phrases whose words co-occur far more often than they occur apart."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    collect_list,
    desc,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from daybook.llm.frames import column, join_lookup, clean_text_column
from daybook.llm.phrase_counts import CountingConfig, count_phrases
from daybook.operators.joins import salted_join
from daybook.sources.workspace import freeze, staging

UNKNOWN_LANGUAGE = "und"

_RANKED_AT_ONCE = 256

# Exact for counts below 10^16, where the products need up to 38 digits.
_SCORE = "1000000 * cast(a AS decimal(38, 0)) * a div (cast(l AS decimal(38, 0)) * r)"


class CollocationConfig(NamedTuple):
    """Thresholds for selecting candidate phrases.

    A candidate has 2 to ``max_words`` words and occurs at least ``min_count`` times. It is dropped
    if a longer candidate contains it and has at least ``absorbing_percent`` of its occurrences.
    """

    max_words: int = 3
    min_count: int = 10
    absorbing_percent: int = 50


def collocations(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    mining: CollocationConfig = CollocationConfig(),
    counting: CountingConfig = CountingConfig(),
) -> DataFrame:
    """Find all collocations per language, using exact n-gram counts over the full corpus.

    A-Z is lower-cased. Words are delimited by spaces and tabs, and no phrase crosses a line break
    or any of ``.,;:!?``. Returns ``lang``, ``phrase``, its count ``a``, the counts ``l`` and ``r``
    of the two parts of its lowest-scoring split, the language's word count ``n``, and that split's
    ``score``, ``floor(1000000 * a * a / (l * r))``. Ties go to the earliest split.

    Null text is treated as empty, and a null language as ``und``. Overlapping occurrences and
    duplicate rows are all counted. A very long text stays in one shard and needs about ten times
    its size in task memory. Empty input gives empty output, and other columns are ignored.
    """
    if mining.max_words < 2:
        raise ValueError("A collocation has at least two words")
    language = when(column(lang).isNull(), UNKNOWN_LANGUAGE).otherwise(
        clean_text_column(lang)
    )
    texts = docs.select(language.alias("lang"), clean_text_column(text).alias("text"))
    with staging(docs.sparkSession) as stage:
        counts = count_phrases(
            texts, mining.max_words, mining.min_count, counting, stage
        )
        candidates = stage(
            _drop_subsumed(counts.phrases.filter(F.size("ids") > 1), mining)
        )
        scored = _score_weakest_splits(candidates, counts.phrases)
        result = stage(scored.join(_decode_phrases(candidates, counts.words), "ids"))
        result = join_lookup(result, counts.totals, ["lang"], "inner", "ids")
        return freeze(result.select("lang", "phrase", "a", "l", "r", "n", "score"))


def rank_collocations(scored: DataFrame, per_language: int) -> DataFrame:
    """Return the top ``per_language`` collocations of each language with a 1-based ``rank``.

    Rows are ordered by descending score, descending count, then phrase in byte order. A score
    histogram prunes most rows before sorting. If many rows tie, they are first ranked within hash
    buckets so that no task sorts a whole language.
    """
    # Scores range from 0 to a million, which bounds the size of each window partition.
    score_window = Window.partitionBy("lang").orderBy(desc("score"))
    higher_count = F.sum("count").over(score_window) - col("count")
    histogram = (
        scored.groupBy("lang", "score").count().withColumn("better", higher_count)
    )
    top_scores = histogram.filter(col("better") < per_language)
    cutoffs = freeze(
        top_scores.groupBy("lang").agg(F.min("score").alias("lowest"), F.sum("count"))
    )
    [max_candidates] = cutoffs.agg(F.max("sum(count)")).first()
    candidates = join_lookup(scored, cutoffs, ["lang"], "inner", "phrase").filter(
        "score >= lowest"
    )

    def take_top_per_bucket(df: DataFrame, num_buckets: int) -> DataFrame:
        bucket = pmod(xxhash64("phrase"), lit(num_buckets))
        window = Window.partitionBy("lang", bucket).orderBy(
            desc("score"), desc("a"), "phrase"
        )
        ranked = df.withColumn("rank", row_number().over(window))
        return ranked.filter(col("rank") <= per_language)

    num_buckets = (max_candidates or 0) // (_RANKED_AT_ONCE * per_language)
    while num_buckets > 1:
        candidates, num_buckets = (
            take_top_per_bucket(candidates, num_buckets),
            num_buckets // _RANKED_AT_ONCE,
        )
    rank = col("rank").cast("long")
    return take_top_per_bucket(candidates, 1).select(
        "lang", rank, *scored.drop("lang").columns
    )


def _drop_subsumed(candidates: DataFrame, mining: CollocationConfig) -> DataFrame:
    """Return the ``ids`` and count ``a`` of the candidates not subsumed by a longer candidate."""
    subphrases = [
        when(F.size("ids") >= size + max(offset, 1), F.slice("ids", offset + 1, size))
        for size in range(2, mining.max_words + 1)
        for offset in range(mining.max_words - size + 1)
    ]
    longer_counts = (
        candidates.select(
            explode(array_compact(array(*subphrases))).alias("ids"), "count"
        )
        .groupBy("ids")
        .agg(F.max("count").alias("longer"))
    )
    keep = isnull("longer") | (
        100 * col("longer") < mining.absorbing_percent * col("a")
    )
    return (
        candidates.toDF("ids", "a")
        .join(longer_counts, "ids", "left")
        .filter(keep)
        .drop("longer")
    )


def _score_weakest_splits(candidates: DataFrame, phrases: DataFrame) -> DataFrame:
    """Add ``l``, ``r`` and ``score`` for each candidate's lowest-scoring split.

    Every part of a frequent phrase is also frequent, so its count is always in ``phrases``.
    """
    splits = candidates.withColumn("cut", explode(sequence(lit(1), F.size("ids") - 1)))
    splits = splits.withColumns(
        {
            "head": F.slice("ids", 1, "cut"),
            "rest": F.slice("ids", col("cut") + 1, F.size("ids")),
        }
    )
    joined = splits
    for part_col, count_col in (("head", "l"), ("rest", "r")):
        part_counts = phrases.toDF(part_col, count_col)
        joined = salted_join(
            joined, part_counts, [part_col], left_id="ids", left_keys_like=splits
        )
    weakest = F.min(struct(expr(_SCORE).alias("score"), "cut", "l", "r")).alias(
        "weakest"
    )
    return joined.groupBy("ids", "a").agg(weakest).select("ids", "a", "weakest.*")


def _decode_phrases(candidates: DataFrame, words: DataFrame) -> DataFrame:
    """Decode each candidate's word ``ids`` into its ``lang`` and ``phrase``."""
    exploded = candidates.select("ids", posexplode("ids").alias("place", "word_id"))
    ordered_words = sort_array(collect_list(struct("place", "word")))["word"]
    return (
        salted_join(exploded, words, ["word_id"], left_id="ids")
        .groupBy("ids", "lang")
        .agg(array_join(ordered_words, " ").alias("phrase"))
    )
