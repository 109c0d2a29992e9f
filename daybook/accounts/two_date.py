"""The two-date accounts, which track each entry's incurred date and transfer date.

These use legacy rules that predate the annual ledger and are kept to reproduce past reports.
Amounts are unsigned, so a refund adds to its type's total, and an entry is counted once per
statement line with the same bank id. ``rule_differences`` lists the affected entries.

In this module ``entries`` come from ``unsigned_entries`` and ``lines`` from ``unsigned_lines``.
"""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    date_sub,
    desc,
    equal_null,
    explode,
    first,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    min_by,
    sequence,
    when,
)

from daybook.accounts.ledger import prepare_entries, resolve_dates
from daybook.functions.entries import bank_delta, binary_delta
from daybook.functions.missing import strict_max, strict_sum
from daybook.functions.money import TOTAL, total
from daybook.operators.cleaning import (
    clean_dates,
    clean_money_digits,
    add_pushdown_barrier,
)
from daybook.operators.joins import salted_join
from daybook.operators.selection import (
    filter_values,
    filter_to_period,
    filter_valid_keys,
)
from daybook.operators.skew import count_rows_by_key
from daybook.operators.totals import pivot_totals, union_tables
from daybook.period import Period
from daybook.policy import TERM_BILL_PATTERN
from daybook.sources.schemas import DATE_CELLS, MONEY_CELLS
from daybook.sources.workspace import freeze

EXCESS_TOLERANCE = Decimal("0.00001")

TRANSFER_COLUMNS = (
    "entry_id",
    "bank_order",
    "description",
    "category",
    "entry_type",
    "pay_method",
    "amount",
    "incurred",
    "transferred",
)


def unsigned_entries(cash_book: DataFrame) -> DataFrame:
    """Parse the cash book with unsigned amounts and add each entry's ``ledger_delta``."""
    typed = clean_money_digits(cash_book, MONEY_CELLS["cash_book"])
    typed = clean_dates(typed, DATE_CELLS["cash_book"])
    return typed.withColumn("ledger_delta", binary_delta("amount", "entry_type"))


def unsigned_statement(statement: DataFrame) -> DataFrame:
    """Parse the bank statement with unsigned amounts and add each line's ``bank_delta``."""
    typed = clean_money_digits(statement, MONEY_CELLS["bank_statement"])
    return clean_dates(typed, DATE_CELLS["bank_statement"]).select(
        "bank_id",
        "bank_order",
        "txn_date",
        "txn_description",
        bank_delta("credit", "debit").alias("bank_delta"),
        "balance",
    )


def unsigned_lines(statement: DataFrame) -> DataFrame:
    """Return the ``unsigned_statement`` lines that have a bank id."""
    return unsigned_statement(filter_valid_keys(statement, "bank_id"))


def join_bank_lines(
    entries: DataFrame, lines: DataFrame, counts: DataFrame | None = None
) -> DataFrame:
    """Left join entries to statement lines on bank id. Unmatched entries appear once.

    ``counts`` is an optional precomputed ``count_rows_by_key`` result for the bank ids.
    """
    id_cols = {"left_id": "entry_id", "right_id": "bank_order"}
    return salted_join(entries, lines, ["bank_id"], **id_cols, counts=counts)


def transfer_date(joined: DataFrame) -> DataFrame:
    """Add ``provisional_date``: the bank transaction date, falling back to the processed date."""
    return joined.withColumn("provisional_date", coalesce("txn_date", "processed"))


def incurred_date(entries: DataFrame) -> DataFrame:
    """Fill null ``incurred`` values from ``processed``, ignoring the invoice date."""
    return entries.withColumn("incurred", coalesce("incurred", "processed"))


def term_bills(entries: DataFrame, pattern: str = TERM_BILL_PATTERN) -> DataFrame:
    """Return the entries whose description matches the term bill pattern."""
    return entries.filter(col("description").rlike(pattern))


def bill_dates(bills: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the distinct term bill dates: the ``provisional_date`` of every bill-line pair.

    To avoid a many-to-many join, bills are aggregated by bank id and lines are deduplicated by
    bank id and date. The bills' processed dates are used where the transaction date is null.
    """
    dates = when(isnull("txn_date"), col("own_days")).otherwise(array("txn_date"))
    return (
        _join_bill_lines(bills, lines)
        .select(explode(dates).alias("bill_date"))
        .distinct()
    )


def _join_bill_lines(bills: DataFrame, lines: DataFrame) -> DataFrame:
    bills_by_id = bills.groupBy("bank_id").agg(
        collect_set("processed").alias("own_days")
    )
    return salted_join(
        bills_by_id, lines.select("bank_id", "txn_date").distinct(), ["bank_id"]
    )


def assign_next_bill(entries: DataFrame, dates: DataFrame) -> DataFrame:
    """Add ``bill_date``: the first bill date after the entry was processed, or null if none.

    An entry processed on a bill date is assigned to the next bill, unless that bill is the last.

    Uses a daily lookup table from the day before the first bill to the last bill. Its size is
    bounded by the date range, so it is broadcast to avoid shuffling the entries.
    """
    bill_date = col("bill_date")
    window = Window.orderBy("bill_date")
    previous_day = date_sub(bill_date, 1)
    range_start = coalesce(lag(bill_date).over(window), previous_day)
    range_end = when(lead(bill_date).over(window).isNull(), bill_date).otherwise(
        previous_day
    )
    date_ranges = freeze(dates.withColumns({"opens": range_start, "closes": range_end}))
    days = explode(sequence("opens", "closes")).alias("day")
    bill_lookup = broadcast(date_ranges.select(days, bill_date))
    first_day = date_ranges.select(F.min("opens")).scalar()
    join_key = when(isnotnull("processed"), greatest("processed", first_day))
    return salted_join(entries.withColumn("day", join_key), bill_lookup, ["day"]).drop(
        "day"
    )


def charged_to_bills(entries: DataFrame, dates: DataFrame) -> DataFrame:
    """Return entries charged to the college account, with the ``bill_date`` that settles each."""
    return assign_next_bill(entries.filter(col("pay_method") == "bill"), dates)


def prepare_transfers(
    entries: DataFrame,
    lines: DataFrame,
    dates: DataFrame,
    keep_bank_date: bool = False,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Build the two-date ledger: one row per entry and line, with the line's date and balance.

    The transfer date is the next of the bill ``dates`` for entries charged to the college account,
    and null if the payment method is null. Other entries use their processed date, or prefer the
    bank date if ``keep_bank_date`` is set. See ``join_bank_lines`` for ``counts``.
    """
    # Assign bills first so that a filter on the transfer date can be pushed below the shuffle.
    billed = assign_next_bill(incurred_date(entries), dates)
    counts = (
        count_rows_by_key(entries, lines, ["bank_id"]) if counts is None else counts
    )
    joined = transfer_date(join_bank_lines(billed, lines, counts))
    default_date_col = "provisional_date" if keep_bank_date else "processed"
    return _with_transferred(joined, default_date_col).select(
        *TRANSFER_COLUMNS, "txn_date", "balance"
    )


def category_net(entries: DataFrame, lines: DataFrame, period: Period) -> DataFrame:
    """Compute ``net_by_category`` without building the two-date ledger.

    Each amount is weighted by its line count, so an entry still counts once per statement line.
    """
    dated = add_pushdown_barrier(incurred_date(entries), "incurred")
    counts = lines.groupBy("bank_id").agg(count("*").alias("lines"))
    with_counts = salted_join(
        dated, counts, ["bank_id"], left_id="entry_id", left_keys_like=entries
    )
    weighted = with_counts.withColumn(
        "amount", col("amount") * coalesce("lines", lit(1))
    )
    return net_by_category(weighted, period)


def net_by_category(transfers: DataFrame, period: Period) -> DataFrame:
    """Compute income, expenditure and net by category for entries incurred in the period.

    A total that would include an unparseable amount is reported as zero.
    """
    in_period = filter_to_period(transfers, "incurred", period.start, period.end)
    totals = pivot_totals(
        in_period, ["category"], "entry_type", "amount", ["income", "expenditure"]
    )
    return totals.withColumn("net", (col("income") - col("expenditure")).cast(TOTAL))


def aggregate_by_bank_id(entries: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the ``count_rows_by_key`` counts, entry total and first line's amount per bank id."""
    is_entry = isnotnull("entry_id")
    entry_amounts = entries.select("bank_id", "entry_id", "ledger_delta")
    return (
        union_tables(
            [entry_amounts, lines.select("bank_id", "bank_order", "bank_delta")]
        )
        .groupBy("bank_id")
        .agg(
            count("entry_id").alias("left_rows"),
            count("bank_order").alias("right_rows"),
            strict_sum(when(is_entry, col("ledger_delta")).otherwise(0)).alias(
                "per_line"
            ),
            min_by("bank_delta", "bank_order").alias("bank_delta"),
        )
    )


def reconcile_excess(
    bank_id_totals: DataFrame, tolerance: Decimal = EXCESS_TOLERANCE
) -> DataFrame:
    """Return ``aggregate_by_bank_id`` ids whose two-date total exceeds their first line's amount.

    The check is one-sided and unreliable for payments made in instalments. Prefer
    ``reconciliation.reconcile``.
    """
    ledger_delta = (col("per_line") * col("right_rows")).cast(TOTAL)
    return (
        filter_valid_keys(bank_id_totals.filter("left_rows > 0"), "bank_id")
        .select("bank_id", ledger_delta.alias("ledger_delta"), "bank_delta")
        .withColumn("error", (col("ledger_delta") - col("bank_delta")).cast(TOTAL))
        .filter(col("error") > tolerance)
    )


def matched_balance(entries: DataFrame, lines: DataFrame, as_of: date) -> DataFrame:
    """Compute ``last_balance`` without building the two-date ledger."""
    last_entries = (
        filter_valid_keys(entries, "bank_id")
        .groupBy("bank_id")
        .agg(F.max("entry_id").alias("entry_id"))
    )
    dated = add_pushdown_barrier(lines, "txn_date")
    matched = salted_join(
        dated,
        last_entries,
        ["bank_id"],
        "inner",
        left_id="bank_order",
        left_keys_like=lines,
    )
    return last_balance(matched, as_of)


def last_balance(transfers: DataFrame, as_of: date) -> DataFrame:
    """Return one row with the balance of the last line before ``as_of`` that matches an entry.

    Ties on the same date are broken by entry order in the cash book.
    """
    before_cutoff = filter_to_period(transfers, "txn_date", end=as_of)
    latest = before_cutoff.orderBy(
        *map(desc, ["txn_date", "entry_id", "bank_order"])
    ).limit(1)
    output_cols = [
        first(name).alias(name) for name in ("txn_date", "bank_order", "balance")
    ]
    return latest.agg(lit(as_of).alias("as_of"), *output_cols)


def outstanding(transfers: DataFrame, as_of: date) -> DataFrame:
    """Return entries incurred but not transferred before ``as_of``, labelled by ledger ``side``."""
    valid_transfers = filter_values(transfers, "entry_type", ["income", "expenditure"])
    is_outstanding = col("transferred").isNull() | (col("transferred") >= as_of)
    side = when(col("entry_type") == "income", "receivables").otherwise("liabilities")
    output_cols = (
        "entry_id",
        "bank_order",
        "description",
        "incurred",
        "transferred",
        "amount",
    )
    incurred = filter_to_period(valid_transfers, "incurred", end=as_of)
    return incurred.filter(is_outstanding).select(side.alias("side"), *output_cols)


def receivables(transfers: DataFrame, as_of: date) -> DataFrame:
    """Return income incurred but not transferred before ``as_of``."""
    return (
        outstanding(transfers, as_of).filter(col("side") == "receivables").drop("side")
    )


def liabilities(transfers: DataFrame, as_of: date) -> DataFrame:
    """Return expenditure incurred but not transferred before ``as_of``."""
    return (
        outstanding(transfers, as_of).filter(col("side") == "liabilities").drop("side")
    )


def reconcile_term_bills(
    cash_book: DataFrame, statement: DataFrame, pattern: str = TERM_BILL_PATTERN
) -> DataFrame:
    """Reconcile each day's term bills against the entries charged to them, using signed amounts.

    A bill paid in instalments is dated by its final instalment. Entries not yet billed are
    grouped in the row with a null date.
    """
    entries = prepare_entries(cash_book)
    lines = unsigned_lines(statement)
    bills = term_bills(entries, pattern)
    bank_dates = (
        _join_bill_lines(bills, lines)
        .groupBy("bank_id")
        .agg(
            F.max(isnull("txn_date")).alias("is_open"),
            F.max("txn_date").alias("banked"),
        )
    )
    last_date = greatest("banked", when(col("is_open"), col("processed")))
    billed = salted_join(
        bills, bank_dates, ["bank_id"], left_id="entry_id", nulls_match=True
    ).select(
        col("entry_id").alias("bill"),
        col("delta").alias("billed"),
        last_date.alias("bill_date"),
    )
    dates = freeze(bill_dates(bills, lines))
    charged = charged_to_bills(entries, dates).select("bill_date", "entry_id", "delta")
    return (
        union_tables([dates, filter_valid_keys(billed, "bill_date"), charged])
        .groupBy("bill_date")
        .agg(
            count("bill").alias("bill_entries"),
            total("billed").alias("bill_total"),
            count("entry_id").alias("charged_entries"),
            total("delta").alias("charged_total"),
            (total("billed") - total("delta")).cast(TOTAL).alias("difference"),
        )
    )


def rule_differences(
    cash_book: DataFrame, statement: DataFrame, pattern: str = TERM_BILL_PATTERN
) -> DataFrame:
    """Return the entries whose amount or dates differ between the annual and two-date ledgers.

    Both rule sets are applied in a single pass, which avoids joining the two ledgers.
    """
    unsigned = clean_money_digits(
        cash_book.withColumn("unsigned", col("amount")), ["unsigned"]
    )
    entries = incurred_date(prepare_entries(unsigned))
    lines = unsigned_lines(statement)
    line_stats = lines.groupBy("bank_id").agg(
        count("*").alias("lines"), strict_max("txn_date").alias("bank_date")
    )
    billed = assign_next_bill(entries, bill_dates(term_bills(entries, pattern), lines))
    joined = salted_join(
        billed, line_stats, ["bank_id"], left_id="entry_id", left_keys_like=cash_book
    )
    weighted_delta = binary_delta("unsigned", "entry_type") * coalesce("lines", lit(1))
    combined = _with_transferred(resolve_dates(joined), "processed").withColumn(
        "two_date_delta", weighted_delta.cast(TOTAL)
    )
    comparisons = {
        "value_differs": ("delta", "two_date_delta"),
        "incurred_differs": ("accounting_date", "incurred"),
        "transfer_differs": ("payment_date", "transferred"),
    }
    value_cols = [name for pair in comparisons.values() for name in pair]
    return (
        add_pushdown_barrier(combined.select("entry_id", *value_cols), *value_cols)
        .withColumns({flag: ~equal_null(*pair) for flag, pair in comparisons.items()})
        .filter(greatest(*comparisons))
    )


def _with_transferred(entries: DataFrame, default_date_col: str) -> DataFrame:
    method = col("pay_method")
    return entries.withColumn(
        "transferred",
        when(method == "bill", col("bill_date")).when(
            method.isNotNull(), col(default_date_col)
        ),
    )
