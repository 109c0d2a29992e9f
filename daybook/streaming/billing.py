"""Streaming jobs over ticket sales, payments and the membership sheet."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, struct
from pyspark.sql.types import StructType

from daybook.billing.debts import (
    DEBT_COLUMNS,
    debt_figures,
    debt_list,
    prepare_payments,
)
from daybook.billing.members import MEMBER_DETAILS, prepare_members
from daybook.billing.tickets import deducted_tickets, price_tickets
from daybook.functions.missing import strict_sum
from daybook.functions.money import TOTAL
from daybook.operators.joins import salted_join
from daybook.operators.keys import repeat_rows
from daybook.operators.totals import union_tables
from daybook.period import Period
from daybook.policy import Patterns
from daybook.sources import folders
from daybook.sources.stored import StoredTable
from daybook.sources.workspace import freeze
from daybook.streaming.live import LiveResult, start, create_table_like

_SNAPSHOT_COLUMNS = ["member_id", "as_of", *MEMBER_DETAILS]
_FACT_COLUMNS = ["is_balance", *_SNAPSHOT_COLUMNS]
_DEBT_LINE_COLUMNS = [name for name in DEBT_COLUMNS if name != "owes"]


def stream_deductions(
    purchases: DataFrame,
    options: DataFrame,
    ticket_events: DataFrame,
    period: Period,
    excluded_events: Iterable[int],
    folder: str,
    every: str | None = None,
    patterns: Patterns = Patterns(),
) -> LiveResult:
    """Maintain each user's count and total of deductible tickets. Only ``purchases`` is a stream.

    Tickets are priced per micro-batch with a batch join. Unlike a streaming join, it can handle
    skew by spreading a popular event across many tasks.
    """
    excluded_events = tuple(excluded_events)
    schema = StructType.fromDDL(f"user_id string, tickets bigint, total {TOTAL}")
    path = folders.child(folder, "result")
    result_table = StoredTable(
        purchases.sparkSession, path, ["user_id"], schema, bucket_by=["user_id"]
    )

    def aggregate_by_user(df: DataFrame) -> DataFrame:
        return df.groupBy("user_id").agg(
            F.sum("tickets").alias("tickets"),
            strict_sum("total").cast(TOTAL).alias("total"),
        )

    def process_batch(batch_df: DataFrame, version: int) -> None:
        tickets_df = price_tickets(batch_df, options, ticket_events, patterns)
        deductions_df = deducted_tickets(tickets_df, period, excluded_events).select(
            "user_id", lit(1).alias("tickets"), col("price_paid").alias("total")
        )
        new_df = freeze(aggregate_by_user(deductions_df))
        existing_df = salted_join(
            result_table.read(near=new_df),
            new_df,
            ["user_id"],
            "semi",
            nulls_match=True,
        )
        result_table.upsert(
            aggregate_by_user(union_tables([existing_df, new_df])), version
        )

    return LiveResult(start(purchases, process_batch, folder, every), result_table.read)


def stream_debts(
    previous_bills: DataFrame, members: DataFrame, folder: str, every: str | None = None
) -> LiveResult:
    """Maintain the debt list, removing members who have paid or are no longer billable.

    The stream maintains a facts table with each member's balance and a count of each distinct
    snapshot. Each micro-batch recomputes the list only for members whose facts changed.
    """
    payments_df = prepare_payments(previous_bills).withColumn("is_balance", lit(True))
    snapshots_df = prepare_members(members).withColumn("is_balance", lit(False))
    combined_df = union_tables([payments_df, snapshots_df])
    facts_df = combined_df.groupBy(*_FACT_COLUMNS).agg(
        *debt_figures(), count("*").alias("copies")
    )
    facts_table = create_table_like(
        facts_df, folder, "facts", _FACT_COLUMNS, bucket_by=["member_id"]
    )
    empty_df = _build_debt_lines(facts_table.read().limit(0))
    result_table = create_table_like(
        empty_df, folder, "result", _DEBT_LINE_COLUMNS, bucket_by=["member_id"]
    )

    def process_batch(batch_df: DataFrame, version: int) -> None:
        changes_df = freeze(batch_df)
        facts_table.upsert(changes_df, version)
        affected_members_df = changes_df.select("member_id").distinct()

        def read_affected_rows(table: StoredTable, keys: list[str]) -> DataFrame:
            df = table.read(near=affected_members_df)
            row_id = struct(*keys)
            return salted_join(
                df,
                affected_members_df,
                ["member_id"],
                "semi",
                left_id=row_id,
                nulls_match=True,
            )

        debt_lines_df = _build_debt_lines(
            freeze(read_affected_rows(facts_table, _FACT_COLUMNS)),
            read_affected_rows(result_table, _DEBT_LINE_COLUMNS),
        )
        result_table.upsert(debt_lines_df, version, delete_where=isnull("copies"))

    def read_result() -> DataFrame:
        return repeat_rows(result_table.read(), "copies").select(*DEBT_COLUMNS)

    return LiveResult(start(facts_df, process_batch, folder, every), read_result)


def _build_debt_lines(facts_df: DataFrame, *previous_dfs: DataFrame) -> DataFrame:
    """Return distinct debt lines with their ``copies`` count, which is null for removed lines."""
    snapshots_df = facts_df.filter(~col("is_balance")).select(
        *_SNAPSHOT_COLUMNS, "copies"
    )
    debts_df = debt_list(facts_df.filter("is_balance"), snapshots_df)
    return (
        union_tables(
            [debts_df, *[df.select(*_DEBT_LINE_COLUMNS) for df in previous_dfs]]
        )
        .groupBy(*_DEBT_LINE_COLUMNS)
        .agg(F.max("owes").alias("owes"), F.sum("copies").alias("copies"))
    )
