"""Naive Bayes category prediction from an entry's description, counterparty and amount.

Categories are scored in blocks, with one column per category. A typical chart of accounts fits in
one block, so an entry needs one row per feature rather than one per feature and category.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    array_position,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    exp,
    explode,
    floor,
    isnotnull,
    lit,
    log,
    log1p,
    rint,
    sort_array,
    struct,
    substring_index,
    try_divide,
    when,
)

from daybook.functions.missing import or_zero
from daybook.functions.text import normalise_name, words
from daybook.learning.features import magnitude
from daybook.operators.joins import salted_join
from daybook.operators.ordering import number_rows
from daybook.operators.skew import target_partition_count
from daybook.sources.workspace import freeze

# Pseudocount per feature, distributed across categories in proportion to their priors.
SMOOTHING = 20.0

# Present in every entry. Its weights are the category log priors.
_BIAS_FEATURE = ""

_BLOCK_SIZE = 24

# Weights quantised to this power-of-two scale sum exactly, so summation order cannot affect ties.
_QUANTIZATION_SCALE = 2**20


class CategoryModel(NamedTuple):
    """Log-odds ``weights`` per feature (``clue``) and ``block``, and ``candidates`` per block."""

    weights: DataFrame
    blocks: DataFrame


def fit_category_model(train_df: DataFrame) -> CategoryModel:
    """Fit model weights from feature-category co-occurrence counts."""
    exploded = train_df.select("category", explode(_extract_features()).alias("clue"))
    counts = freeze(exploded.groupBy("clue", "category").count())
    category_counts = counts.filter(col("clue") == _BIAS_FEATURE)
    category_index = col("line_no") - 1
    categories = number_rows(category_counts, ["category"]).select(
        "category",
        floor(category_index / _BLOCK_SIZE).alias("block"),
        (category_index % _BLOCK_SIZE).alias("slot"),
        (col("count") / category_counts.select(F.sum("count")).scalar()).alias("prior"),
    )
    weight = when(col("clue") == _BIAS_FEATURE, log("prior")).otherwise(
        log1p(col("count") / (SMOOTHING * col("prior")))
    )
    slot_weights = [
        F.sum(when(col("slot") == n, col("weight"))) for n in range(_BLOCK_SIZE)
    ]
    weights = (
        salted_join(counts, categories, ["category"], left_id="clue")
        .withColumn("weight", rint(weight * _QUANTIZATION_SCALE) / _QUANTIZATION_SCALE)
        .groupBy("clue", "block")
        .agg(array(*slot_weights).alias("weights"))
    )
    candidates = sort_array(collect_list("category")).alias("candidates")
    return CategoryModel(weights, categories.groupBy("block").agg(candidates))


def classify(entries: DataFrame, model: CategoryModel) -> DataFrame:
    """Return each entry's recorded category, predicted category and prediction probability."""
    entry_keys = ["entry_id", "category"]
    features = freeze(entries.select(*entry_keys, _extract_features().alias("clues")))
    exploded = features.select(*entry_keys, explode("clues").alias("clue"))
    weight_sums = array(*[F.sum(col("weights")[slot]) for slot in range(_BLOCK_SIZE)])
    # The join spreads an entry's features across partitions. Repartition by entry first, or partial
    # aggregation would make each task hold an aggregation buffer for most of its input rows.
    scored = (
        salted_join(exploded, model.weights, ["clue"], left_id="entry_id")
        .repartition(target_partition_count(entries), *entry_keys)
        .groupBy(*entry_keys, "block")
        .agg(array_compact(weight_sums).alias("scores"))
        .withColumn(
            "top", F.max(array_max("scores")).over(Window.partitionBy(*entry_keys))
        )
    )
    exp_sum = aggregate("scores", lit(0.0), lambda acc, x: acc + exp(x - col("top")))
    top_position = array_position("scores", col("top")).cast("int").alias("place")
    best = scored.groupBy(*entry_keys).agg(
        F.min(when(top_position > 0, struct("block", top_position))).alias("winner"),
        or_zero(try_divide(lit(1.0), F.sum(exp_sum))).alias("confidence"),
    )
    predictions = freeze(best.select(*entry_keys, "winner.*", "confidence"))
    return salted_join(predictions, model.blocks, ["block"], left_id="entry_id").select(
        *entry_keys,
        element_at("candidates", col("place")).alias("predicted_category"),
        "confidence",
    )


def propose_categories(ledger: DataFrame, cutoff_date: date) -> DataFrame:
    """Train on categorised entries accounted before ``cutoff_date`` and classify all others."""
    is_historical = (col("accounting_date") < cutoff_date).eqNullSafe(True)
    is_training = is_historical & isnotnull("category")
    return classify(
        ledger.filter(~is_training), fit_category_model(ledger.filter(is_training))
    )


def _extract_features() -> Column:
    name = normalise_name("counterparty")
    features = {
        "name": name,
        "trade": substring_index(name, " ", -1),
        "method": normalise_name("pay_method"),
        "size": magnitude("delta", base=3.0),
    }
    prefixed = [
        concat_ws("", lit(f"{prefix}:"), value) for prefix, value in features.items()
    ]
    return concat(array(lit(_BIAS_FEATURE), *prefixed), words("description"))
