"""Member debts from previous bills, and bills for the upcoming term."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, max_by, struct, when

from daybook.billing.members import MEMBER_DETAILS, resolve_person_ids, prepare_members
from daybook.billing.tickets import billed_tickets
from daybook.functions.missing import is_in, null_count, or_zero
from daybook.functions.money import FINE_TOTAL, TOTAL, total, total_where
from daybook.operators.cleaning import clean_money, round_money
from daybook.operators.joins import salted_join
from daybook.operators.keys import count_copies, repeat_rows
from daybook.operators.selection import (
    filter_equal_or_null,
    label_rows,
    project,
    filter_valid_keys,
)
from daybook.operators.totals import union_tables
from daybook.period import Period
from daybook.sources.schemas import MONEY_CELLS

AFFILIATED = "Yes"
DEBT_COLUMNS = ("member_id", "member_no", "owes", "surname", "other_names")


def prepare_payments(previous_bills: DataFrame) -> DataFrame:
    """Parse payments to four decimal places, because shared bills leave fractions of a penny."""
    return clean_money(previous_bills, MONEY_CELLS["previous_bills"], places=4)


def debt_figures() -> list[Column]:
    """Return aggregates over parsed payments: ``known_debt`` and the ``unreadable`` null count."""
    return [
        (-F.sum("payment")).cast(FINE_TOTAL).alias("known_debt"),
        null_count("payment").alias("unreadable"),
    ]


def member_balances(previous_bills: DataFrame) -> DataFrame:
    """Compute ``debt_figures`` per member. Rows with a null member id form a single group."""
    return prepare_payments(previous_bills).groupBy("member_id").agg(*debt_figures())


def join_members(debts: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Left join debts to all snapshots with the same member id and date."""
    return salted_join(
        debts,
        filter_valid_keys(snapshots, "as_of"),
        ["member_id", "as_of"],
        right_id=struct(*MEMBER_DETAILS),
        nulls_match=True,
    )


def debt_list(balances: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return debts of members who are affiliated or of unknown status, one row per latest record.

    Members with an unparseable payment have no known balance and are excluded; ``exceptions``
    reports them. ``balances`` may hold several partial balances per member. The parsed
    ``snapshots`` are deduplicated with a ``copies`` count, which carries through to the output.
    """
    balance_cols = ["known_debt", "unreadable"]
    all_snapshots_dated = count("as_of") == null_count("unreadable")
    # Compute the balance and the latest snapshot date in a single aggregation.
    per_member = (
        union_tables(
            [
                balances.select("member_id", *balance_cols),
                snapshots.select("member_id", "as_of"),
            ]
        )
        .groupBy("member_id")
        .agg(
            *[F.sum(name).alias(name) for name in balance_cols],
            when(all_snapshots_dated, F.max("as_of")).alias("as_of"),
        )
    )
    joined = join_members(_filter_debtors(per_member), snapshots).fillna({"copies": 1})
    billable = filter_equal_or_null(joined, "affiliated", AFFILIATED)
    return project(billable, drop=["as_of", "affiliated"], front=DEBT_COLUMNS)


def member_debts(previous_bills: DataFrame, members: DataFrame) -> DataFrame:
    """Build the ``debt_list`` from the source sheets, expanding ``copies`` into duplicate rows."""
    partial_balances = prepare_payments(previous_bills).withColumns(
        {"known_debt": -col("payment"), "unreadable": isnull("payment").cast("int")}
    )
    return repeat_rows(
        debt_list(partial_balances, count_copies(prepare_members(members))), "copies"
    )


def exceptions(previous_bills: DataFrame, members: DataFrame) -> DataFrame:
    """Return each ``reason`` a debtor is excluded, duplicated or unidentified in the debt list."""
    all_dated = ~col("undated")
    reasons = {
        "unreadable_payment": col("unreadable") > 0,
        "no_record": isnull("undated"),
        "undated_snapshot": col("undated"),
        "tied_snapshots": all_dated & (col("records") > 1),
        "not_affiliated": all_dated & (col("unaffiliated") > 0),
    }
    debtors = member_balances(previous_bills).filter(col("known_debt") > 0)
    joined = salted_join(
        debtors, _summarize_snapshots(members), ["member_id"], nulls_match=True
    )
    return label_rows(joined, "reason", reasons).select(
        "member_id", "reason", "known_debt"
    )


def term_bills(
    tickets: DataFrame,
    previous_bills: DataFrame,
    members: DataFrame,
    period: Period,
    excluded_events: Iterable[int],
) -> DataFrame:
    """Compute the amount ``due`` per member: arrears and ticket charges less barcode deductions."""
    debtors = _filter_debtors(member_balances(previous_bills)).join(
        _summarize_snapshots(members), "member_id", "left"
    )
    is_unaffiliated = ~col("undated") & (col("unaffiliated") == col("records"))
    arrears = debtors.filter(~is_unaffiliated.eqNullSafe(True)).select(
        "member_id", "owes"
    )
    charges = billed_tickets(tickets, period).select(
        col("user_id").alias("member_id"),
        "price_paid",
        isnull("price_paid").alias("lacks_price"),
        (col("deductible") & ~is_in("event_id", excluded_events)).alias("deducted"),
    )
    bills = (
        filter_valid_keys(union_tables([arrears, charges]), "member_id")
        .groupBy("member_id")
        .agg(
            total("owes").alias("arrears"),
            total("price_paid").alias("charges"),
            total_where(col("deducted"), "price_paid").alias("deductions"),
            count_if("lacks_price").alias("unpriced"),
        )
    )
    due = col("arrears") + col("charges") - col("deductions")
    return bills.withColumn("due", due.cast(TOTAL))


def person_balances(previous_bills: DataFrame, members: DataFrame) -> DataFrame:
    """Return each login with its person id and that person's total debt across all logins."""
    logins = resolve_person_ids(members)
    per_person = (
        logins.join(member_balances(previous_bills), "member_id", "left")
        .groupBy("person_id")
        .agg(
            count("*").alias("id_count"),
            or_zero(F.sum("known_debt")).cast(FINE_TOTAL).alias("person_owes"),
        )
    )
    return salted_join(logins, per_person, ["person_id"], left_id="member_id")


def _filter_debtors(balances: DataFrame) -> DataFrame:
    """Return members with a fully known, positive debt, rounded to the penny as ``owes``."""
    debtors = balances.filter((col("unreadable") == 0) & (col("known_debt") > 0))
    return round_money(
        project(debtors, {"known_debt": "owes"}, drop=["unreadable"]), ["owes"]
    )


def _summarize_snapshots(members: DataFrame) -> DataFrame:
    """Flag members with an ``undated`` snapshot and count each member's latest records."""
    daily_counts = (
        prepare_members(members)
        .groupBy("member_id", "as_of")
        .agg(
            count("*").alias("records"),
            count_if(col("affiliated") != AFFILIATED).alias("unaffiliated"),
        )
    )
    return daily_counts.groupBy("member_id").agg(
        (null_count("as_of") > 0).alias("undated"),
        max_by("records", "as_of").alias("records"),
        max_by("unaffiliated", "as_of").alias("unaffiliated"),
    )
