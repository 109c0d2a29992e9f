"""Stream cash book edits, retracting each edited entry's previous contribution to the totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from daybook.accounts.ledger import exclude_internal, prepare_entries
from daybook.functions.dates import month_start
from daybook.functions.money import total
from daybook.incremental.edits import EDIT_MARKS, unedited, winning_edits
from daybook.operators.joins import salted_join
from daybook.operators.totals import union_tables
from daybook.sources.workspace import freeze
from daybook.streaming.live import LiveResult, start, create_table_like

_GROUP_KEYS = ["month_start", "category"]


def stream_category_totals(
    cash_book: DataFrame, edits: DataFrame, folder: str, every: str | None = None
) -> LiveResult:
    """Maintain entry count, income and expenditure per month and category from a stream of edits.

    ``cash_book`` is the static initial state. Each entry's current contribution is stored
    alongside the totals, and a group is deleted when its entry count reaches zero.
    """
    initial_entries_df = _compute_contributions(unedited(cash_book))
    entries_table = create_table_like(
        initial_entries_df, folder, "entries", ["entry_id"], bucket_by=["entry_id"]
    )
    entries_table.create(initial_entries_df)
    initial_totals_df = _sum_deltas(_signed_deltas(entries_table.read(), 1))
    totals_table = create_table_like(
        initial_totals_df, folder, "result", _GROUP_KEYS, bucket_by=_GROUP_KEYS
    )
    totals_table.create(initial_totals_df)

    def process_batch(batch_df: DataFrame, version: int) -> None:
        latest_edits_df = freeze(
            winning_edits(batch_df, entries_table.read(near=batch_df))
        )
        retractions_df = _signed_deltas(latest_edits_df.select("replaces.*"), -1)
        deltas_df = freeze(
            _sum_deltas(
                union_tables([_signed_deltas(latest_edits_df, 1), retractions_df])
            )
        )
        existing_df = salted_join(
            totals_table.read(near=deltas_df),
            deltas_df,
            _GROUP_KEYS,
            "semi",
            nulls_match=True,
        )
        # Write the totals first, so that a replay still finds the rows that the edits replace.
        totals_table.upsert(
            _sum_deltas(union_tables([existing_df, deltas_df])),
            version,
            col("entries") == 0,
        )
        entries_table.upsert(latest_edits_df.drop("replaces"), version)

    return LiveResult(
        start(_compute_contributions(edits), process_batch, folder, every),
        totals_table.read,
    )


def _compute_contributions(df: DataFrame) -> DataFrame:
    return prepare_entries(df).select(
        "entry_id",
        month_start("arose").alias("month_start"),
        "category",
        "delta",
        *EDIT_MARKS,
    )


def _signed_deltas(contributions_df: DataFrame, sign: int) -> DataFrame:
    """Return deltas for entries that are neither removed nor internal. A sign of -1 retracts."""
    delta = col("delta")
    return exclude_internal(contributions_df.filter(~col("removed"))).select(
        *_GROUP_KEYS,
        lit(sign).alias("entries"),
        when(delta > 0, sign * delta).alias("income"),
        when(delta < 0, -sign * delta).alias("expenditure"),
    )


def _sum_deltas(deltas_df: DataFrame) -> DataFrame:
    return deltas_df.groupBy(*_GROUP_KEYS).agg(
        F.sum("entries").alias("entries"),
        total("income").alias("income"),
        total("expenditure").alias("expenditure"),
    )
