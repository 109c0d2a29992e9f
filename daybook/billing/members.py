"""Transformations for the membership sheet, which holds dated snapshots of each member."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, row_number, struct

from daybook.billing.tickets import join_events
from daybook.operators.cleaning import (
    clean_dates,
    clean_timestamps,
    add_pushdown_barrier,
)
from daybook.operators.joins import asof_join
from daybook.operators.keys import get_latest_snapshot
from daybook.operators.linking import build_shared_value_edges, with_component_id
from daybook.operators.selection import filter_valid_keys
from daybook.sources.schemas import DATE_CELLS
from daybook.sources.workspace import freeze

MEMBER_DETAILS = ("affiliated", "member_no", "surname", "other_names")


def prepare_members(members: DataFrame) -> DataFrame:
    """Parse the date of each snapshot."""
    return add_pushdown_barrier(clean_dates(members, DATE_CELLS["members"]), "as_of")


def latest_records(members: DataFrame) -> DataFrame:
    """Return each member's latest snapshots, including ties, or none if any has a null date."""
    return get_latest_snapshot(prepare_members(members), "member_id", "as_of")


def build_member_history(members: DataFrame) -> DataFrame:
    """Build an SCD Type 2 member history with ``version``, ``valid_from`` and ``valid_to``.

    Same-day snapshots are deduplicated by taking the maximum details struct. Aggregating first
    means the window processes one row per member and day rather than every snapshot.
    """
    details = struct("member_no", "affiliated", "surname", "other_names")
    daily_snapshots = (
        filter_valid_keys(prepare_members(members), "member_id", "as_of")
        .groupBy("member_id", "as_of")
        .agg(F.max(details).alias("details"))
    )
    member_window = Window.partitionBy("member_id").orderBy("as_of")
    has_changed = ~col("details").eqNullSafe(lag("details").over(member_window))
    return (
        daily_snapshots.withColumn("changed", has_changed)
        .filter("changed")
        .select(
            "member_id",
            row_number().over(member_window).alias("version"),
            col("as_of").alias("valid_from"),
            lead("as_of").over(member_window).alias("valid_to"),
            *[f"details.{name}" for name in MEMBER_DETAILS],
        )
    )


def membership_at_event(
    purchases: DataFrame, ticket_events: DataFrame, members: DataFrame
) -> DataFrame:
    """Join each purchase to the buyer's membership record as of the event date."""
    event_dates = clean_timestamps(ticket_events, ["event_time"], as_date=True).select(
        "event_id", col("event_time").alias("event_date")
    )
    dated = join_events(purchases, event_dates, purchases)
    tickets = freeze(dated.select("purchase_id", "user_id", "event_date"))
    history = build_member_history(members).select(
        col("member_id").alias("user_id"), "valid_from", "affiliated", "member_no"
    )
    return asof_join(
        tickets,
        history,
        "event_date",
        "valid_from",
        by=["user_id"],
        fact_id="purchase_id",
    )


def resolve_person_ids(members: DataFrame) -> DataFrame:
    """Assign each login a ``person_id``: the smallest login connected by shared member numbers."""
    valid_members = filter_valid_keys(members, "member_id")
    member_numbers = (
        filter_valid_keys(valid_members, "member_no")
        .select("member_id", "member_no")
        .distinct()
    )
    edges = build_shared_value_edges(member_numbers, "member_id", ["member_no"])
    logins = valid_members.select("member_id").distinct()
    return with_component_id(
        logins, "member_id", edges, "person_id", row_id="member_id"
    )
