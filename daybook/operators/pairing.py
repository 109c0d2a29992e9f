"""Greedy one-to-one matching by amount and date, without enumerating the candidate pairs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    date_sub,
    get,
    least,
    lit,
    struct,
    unix_date,
)

from daybook.functions.missing import or_zero
from daybook.operators.joins import salted_join
from daybook.operators.ordering import running_totals
from daybook.operators.skew import find_hot_keys
from daybook.sources.workspace import freeze


def pair_off(left: DataFrame, right: DataFrame, within_days: int) -> DataFrame:
    """Match each left row to at most one right row of equal amount, up to ``within_days`` earlier.

    Both inputs have three non-null columns: amount, day and id. Returns ``taker`` (the left id),
    ``offer`` (the right id), ``amount`` and ``gap_days``.

    Equivalent to sorting all pairs by gap, left id and right id, and accepting those where both
    rows are still unmatched. At a given gap, one day's left rows can only match the right rows of
    a single day, and both are consumed in id order. So it is enough to compute the number of
    matches at each gap and each row's rank within its day.
    """
    keys = ["amount", "day"]
    is_left = col("is_taker")
    combined = left.select("*", lit(True)).union(right.select("*", lit(False)))
    combined = freeze(combined.toDF(*keys, "id", "is_taker"))
    is_skewed = bool(find_hot_keys(combined, keys))
    ranked = running_totals(
        combined, {"rank": lit(1)}, ["id"], [*keys, "is_taker"], is_skewed
    )
    counts = combined.groupBy(*keys).agg(
        count_if(is_left).alias("takers"), count_if(~is_left).alias("offers")
    )
    match_rounds = _compute_match_rounds(counts, within_days)
    left_with_rounds = salted_join(
        ranked.filter(is_left),
        match_rounds,
        keys,
        "inner",
        left_id="id",
        left_keys_like=combined,
    )
    match_round = get(F.filter("turns", lambda x: col("rank") <= x["last_rank"]), 0)
    assignments = left_with_rounds.withColumn("turn", match_round).select(
        col("id").alias("taker"),
        "amount",
        "turn.gap_days",
        date_sub("day", col("turn.gap_days")).alias("day"),
        (col("rank") + col("turn.rank_shift")).alias("rank"),
    )
    return assignments.join(ranked.filter(~is_left), [*keys, "rank"]).select(
        "taker", col("id").alias("offer"), "amount", "gap_days"
    )


def _compute_match_rounds(counts: DataFrame, within_days: int) -> DataFrame:
    """Compute ``turns``, an array with one matching round per gap, for each amount and day.

    A round matches the remaining left rows up to ``last_rank``. The left row of rank r matches the
    right row of rank r + ``rank_shift`` from ``gap_days`` earlier. The window has at most one row
    per day.
    """
    window = Window.partitionBy("amount").orderBy("day_number")
    left_matched = col("served")
    right_matched = col("gone")
    left_unmatched = col("takers") - left_matched
    right_unmatched = col("offers") - right_matched
    zero = lit(0).cast("bigint")
    state = counts.withColumns(
        {"day_number": unix_date("day"), "served": zero, "gone": zero}
    )
    for gap in range(within_days + 1):
        preceding = window.rangeBetween(-gap, -gap)
        following = window.rangeBetween(gap, gap)
        state = state.withColumns(
            {
                "served": left_matched
                + least(
                    left_unmatched, or_zero(F.max(right_unmatched).over(preceding))
                ),
                "gone": right_matched
                + least(
                    right_unmatched, or_zero(F.max(left_unmatched).over(following))
                ),
                "rank_shift": F.max(right_matched).over(preceding) - left_matched,
            }
        )
        match_round = struct(
            lit(gap).alias("gap_days"), left_matched.alias("last_rank"), "rank_shift"
        )
        state = state.withColumn(f"turn_{gap}", match_round)
    match_rounds = array(*[f"turn_{gap}" for gap in range(within_days + 1)])
    return state.filter(left_matched > 0).select(
        "amount", "day", match_rounds.alias("turns")
    )
