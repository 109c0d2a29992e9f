"""Mixing sources to target weights, with built-in functions only.

Each document gets a pseudo-random key. A source is taken whole as often as its budget allows, and
then once more in key order up to the exact word at which the budget ends. So the whole mix is
described by one row per source, and texts are never sorted.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    split,
    struct,
    when,
    xxhash64,
)

from daybook.llm.frames import column, join_lookup, pack, unpack
from daybook.operators.ordering import running_totals
from daybook.sources.workspace import freeze

_SPACE = r"[\x20\x09-\x0D]"
_NOT_SPACE = r"[^\x20\x09-\x0D]"


class MixConfig(NamedTuple):
    """How much of each source to take.

    ``weights`` is by source name, where a source left out weighs nothing, or a sequence that
    repeats over the sources in code point order, the null source last. The sources share
    ``volume`` times the size of the corpus. None gets more than ``max_epochs`` times its own size;
    the excess is shared among the others by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_epochs: int = 1
    seed: int = 0


def allocate_words(
    docs: DataFrame,
    recipe: MixConfig,
    id_column: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """How many words the mix takes from each document.

    Returns one row per input row: the id, ``source``, ``size`` (words between ASCII white space),
    ``source_size``, the source's ``target``, and ``taken``, which counts repeats. A source's taken
    words add up to its target rounded to a whole word.

    A null source is a source of its own, a null or empty text has size 0, and a null id is
    allowed. Repeated rows each count; if the cut falls on them they share the rest equally,
    rounded down. An empty table stays empty, and other columns are ignored. The result does not
    depend on the order or partitioning of the rows.
    """
    sized = _count_words(docs, recipe, id_column, source, text)
    planned = join_lookup(
        sized, _plan_epochs(sized, recipe), ["source"], "inner", "key"
    )
    taken = (_full_copy_count() * col("size") + _partial_word_count()).alias("taken")
    return planned.select(
        col("id").alias(id_column), "size", "source_size", "target", taken, "source"
    )


def mix(
    docs: DataFrame,
    recipe: MixConfig,
    id_column: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """The mixed corpus: each row as often as ``allot`` takes it, with all its columns.

    In the last, partial copy of the document on which a source's cut falls, the text ends after
    the last word taken. Documents without words add nothing to a mix and are left out. Null sources
    and ids, ties and repeated rows are treated as by ``allot``, and an empty table stays empty.
    """
    plan = _plan_epochs(_count_words(docs, recipe, id_column, source, text), recipe)
    rows = pack(
        docs.filter(column(text).rlike(_NOT_SPACE)),
        source=column(source).cast("string"),
        key=_sampling_key(recipe, id_column, text),
    )
    n_copies = _full_copy_count() + (_partial_word_count() > 0).cast("long")
    copies = (
        join_lookup(rows, plan, ["source"], "inner", "key")
        .filter(n_copies > 0)
        .withColumn("copy", explode(sequence(lit(1), n_copies)))
    )
    whole = col("row")[text]
    words = split(whole, f"(?<={_NOT_SPACE})(?={_SPACE})")
    part = array_join(F.slice(words, 1, col("cut_words").cast("int")), "")
    return unpack(
        copies, **{text: when(col("copy") > _full_copy_count(), part).otherwise(whole)}
    )


def _sampling_key(recipe: MixConfig, id_column: str, text: str) -> Column:
    return xxhash64(lit(recipe.seed), column(id_column), column(text))


def _count_words(
    docs: DataFrame, recipe: MixConfig, id_column: str, source: str, text: str
) -> DataFrame:
    size = coalesce(regexp_count(column(text), lit(f"{_NOT_SPACE}+")), lit(0))
    return freeze(
        docs.select(
            column(id_column).alias("id"),
            column(source).cast("string").alias("source"),
            _sampling_key(recipe, id_column, text).alias("key"),
            size.cast("long").alias("size"),
        )
    )


def _full_copy_count() -> Column:
    return col("epochs") + when(col("key") < col("cut_key"), 1).otherwise(0)


def _partial_word_count() -> Column:
    return when(col("key") == col("cut_key"), col("cut_words")).otherwise(0)


def _plan_epochs(sized: DataFrame, recipe: MixConfig) -> DataFrame:
    """Per source: its target, its whole ``epochs``, and where the last, partial one is cut."""
    budget = F.round("target").cast("long")
    source_size = greatest("source_size", lit(1))
    budgets = freeze(
        _compute_source_targets(sized, recipe).withColumns(
            {
                "epochs": _integer_divide(budget, source_size),
                "rest": budget % source_size,
            }
        )
    )
    keys = sized.groupBy("source", "key").agg(
        F.sum("size").alias("size"), count("*").alias("n")
    )
    # A source's rows are range-partitioned over many tasks, however large it is.
    summed = running_totals(keys, {"through": "size"}, ["key"], by=["source"])
    left_over = col("rest") - (col("through") - col("size"))
    cut = struct(
        col("key").alias("cut_key"),
        _integer_divide(left_over, col("n")).alias("cut_words"),
    )
    return freeze(
        join_lookup(summed, budgets, ["source"], "inner", "key")
        .groupBy("source", "source_size", "target", "epochs")
        .agg(F.min(when(col("through") > col("rest"), cut)).alias("cut"))
        .select("source", "source_size", "target", "epochs", "cut.*")
    )


def _compute_source_targets(sized: DataFrame, recipe: MixConfig) -> DataFrame:
    """Share the volume out by weight, under each source's ceiling.

    Sources reach their ceilings in the order of ceiling over weight. Supposing that all before a
    source are full gives a number of words per unit of weight for the others, and the largest of
    those numbers is the one that repeated resharing ends at.
    """
    sources = freeze(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    ceiling = col("source_size") * recipe.max_epochs
    weight = col("weight")
    sources = _with_weights(sources, recipe.weights)
    all_words, all_weight = sources.agg(F.sum("source_size"), F.sum(weight)).first()

    filling = running_totals(
        sources.filter(weight > 0),
        {"ceilings": ceiling, "weights": weight},
        [ceiling / weight, "source"],
    )
    words_left = lit(all_words) * recipe.volume - (col("ceilings") - ceiling)
    weight_left = greatest(lit(all_weight) - (col("weights") - weight), weight)
    level = filling.agg(F.max(words_left / weight_left)).first()[0] or 0.0
    return sources.select(
        "source", "source_size", least(ceiling, weight * level).alias("target")
    )


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if (
        min(weights.values() if isinstance(weights, Mapping) else weights, default=-1)
        < 0
    ):
        raise ValueError("Give at least one weight, and none below zero")
    if isinstance(weights, Mapping):
        named = [
            when(col("source").eqNullSafe(s), float(w)) for s, w in weights.items()
        ]
        return sources.withColumn("weight", coalesce(*named, lit(0.0)))
    numbered = running_totals(sources, {"position": lit(1)}, ["source"])
    cycle = lit([float(weight) for weight in weights])
    return numbered.withColumn("weight", cycle[(col("position") - 1) % len(weights)])


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    """Division of whole numbers that does not pass through floating point."""
    return call_function("div", dividend, divisor)
