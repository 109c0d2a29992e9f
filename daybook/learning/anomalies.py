"""Anomaly scoring for ledger entries, based on conditional feature frequencies."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    datediff,
    greatest,
    inline,
    lit,
    log2,
    struct,
    when,
    xxhash64,
    year,
)

from daybook.functions.rows import to_struct
from daybook.functions.text import normalise_name
from daybook.learning.features import magnitude
from daybook.operators.joins import salted_join
from daybook.sources.workspace import freeze

# Maps each scored feature to the feature it is conditioned on. The first group has low
# cardinality; the second has roughly as many value combinations as there are counterparties.
CONDITIONING_FEATURES = (
    {"amount": "category", "method": "category", "delay": "method", "year": "category"},
    {"category": "counterparty"},
)


def score_entries(ledger: DataFrame) -> DataFrame:
    """Return each entry's per-feature surprisal in bits, the total ``score`` and a ``reason``.

    Surprisal compares the frequency of a feature's value with that of the mode, among entries
    with the same conditioning value. Zero means as frequent as the mode, and ten bits means about
    a thousand times rarer. Sparse history can therefore only produce low scores. The reason is
    the highest-scoring feature.
    """
    features = {
        "amount": magnitude("delta", base=3.0),
        "category": col("category"),
        "counterparty": normalise_name("counterparty"),
        "method": normalise_name("pay_method"),
        "delay": magnitude(datediff("payment_date", "accounting_date"), base=3.0),
        "year": year("accounting_date"),
    }
    # Hashing gives all features the same type and treats null as an ordinary value.
    hashed = [xxhash64(feature).alias(name) for name, feature in features.items()]
    scored = entries = freeze(ledger.select("entry_id", *hashed))
    for conditioning in CONDITIONING_FEATURES:
        feature_cols = sorted({*conditioning, *conditioning.values()})
        scores = _score_profiles(
            freeze(entries.groupBy(*feature_cols).count()), feature_cols, conditioning
        )
        scored = salted_join(
            scored, scores, feature_cols, left_id="entry_id", left_keys_like=entries
        )

    bits = {
        name: col(f"{name}_bits") for group in CONDITIONING_FEATURES for name in group
    }
    max_bits = greatest(*bits.values())
    reason = coalesce(*[when(value == max_bits, name) for name, value in bits.items()])
    return scored.select(
        "entry_id",
        F.round(sum(bits.values()), 3).alias("score"),
        when(max_bits > 0, reason).alias("reason"),
        *bits.values(),
    )


def _score_profiles(
    profiles: DataFrame, feature_cols: list[str], conditioning: Mapping[str, str]
) -> DataFrame:
    """Compute per-feature surprisal from feature value combinations and their ``count``."""
    feature_structs = [
        to_struct(aspect=lit(name), given=given, value=name)
        for name, given in conditioning.items()
    ]
    unpivoted = profiles.select("*", inline(array(*feature_structs)))
    context_keys = ["aspect", "given"]
    value_keys = ["aspect", "given", "value"]

    counts = unpivoted.groupBy(*value_keys).agg(F.sum("count").alias("entries"))
    mode_counts = counts.groupBy(*context_keys).agg(F.max("entries").alias("commonest"))
    model = salted_join(counts, mode_counts, context_keys, left_id="value")
    bits = F.round(log2(col("commonest") / col("entries")), 3)
    score_aggs = [
        F.max(when(col("aspect") == name, bits)).alias(f"{name}_bits")
        for name in conditioning
    ]
    joined = salted_join(unpivoted, model, value_keys, left_id=struct(*feature_cols))
    return joined.groupBy(*feature_cols).agg(*score_aggs)
