"""Match batches of unpaid entries to single statement lines, such as paying-in slips.

In a large cash book, some subset of entries sums to any given amount, so a matching total alone is
not evidence. A batch must have a ``basis``, a reason to believe its entries were paid together, and
must be a contiguous run of the open entries sharing that basis, in processing order.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    floor,
    inline,
    least,
    lit,
    log2,
    max_by,
    sequence,
    sqrt,
    struct,
    to_json,
    unix_date,
    when,
    xxhash64,
)

from daybook.accounts.matching import match_one_to_one, open_entries, open_lines
from daybook.functions.missing import ColumnOrName
from daybook.functions.money import MONEY
from daybook.functions.rows import to_struct
from daybook.functions.text import normalise_name, short_key
from daybook.operators.joins import salted_join
from daybook.operators.ordering import with_previous_values, running_totals
from daybook.operators.pairing import pair_off
from daybook.operators.selection import filter_valid_keys
from daybook.operators.totals import union_tables
from daybook.sources.workspace import freeze

# Maximum days between processing a batch's first entry and the batch appearing on the statement.
BATCH_CLEARING_DAYS = 10

_BATCH_GROUP_KEYS = ["inward", "strength", "label"]
_OUTPUT_COLUMNS = [
    "bank_order",
    "txn_date",
    "account_gain",
    "entry_id",
    "processed",
    "delta",
    "entries",
]


def match_batches(
    entries: DataFrame, bank: DataFrame, within_days: int = BATCH_CLEARING_DAYS
) -> DataFrame:
    """Find batches of open entries that sum exactly to an open line, one row per matched entry.

    The most likely batches are matched first: all entries from one day that share a basis. Next,
    one-to-one matches are excluded, and the remaining lines are matched against runs of any length,
    which may cover part of a day or several days. A line that loses an entry to a higher-priority
    batch is retried against the remaining entries. No line or entry is matched twice.
    """
    members = freeze(_explode_batch_groups(open_entries(entries)))
    lines = freeze(open_lines(bank).select("account_gain", "txn_date", "bank_order"))
    results = [freeze(_match_daily_totals(members, lines, within_days))]

    one_to_one = match_one_to_one(
        entries.join(results[0], "entry_id", "anti"),
        bank.join(_matched_lines(results[0]), "bank_order", "anti"),
    )
    matched = freeze(
        union_tables([results[0], one_to_one]).select("bank_order", "entry_id")
    )
    while not (
        lines := freeze(lines.join(_matched_lines(matched), "bank_order", "anti"))
    ).isEmpty():
        members = freeze(members.join(matched, "entry_id", "anti"))
        candidates = freeze(_match_best_runs(members, lines, within_days))
        matched = freeze(_resolve_conflicts(candidates))
        results.append(matched)
        lines = lines.join(_matched_lines(candidates), "bank_order", "semi")
    gap_days = datediff("txn_date", "processed").alias("gap_days")
    return union_tables(
        df.select(*_OUTPUT_COLUMNS, gap_days, "basis") for df in results
    )


def _matched_lines(matches: DataFrame) -> DataFrame:
    return matches.select("bank_order").distinct()


def _resolve_conflicts(candidates: DataFrame) -> DataFrame:
    """Keep the batches that have the highest ``preference`` for every entry they contain."""
    max_preference = candidates.groupBy("entry_id").agg(
        F.max("preference").alias("highest")
    )
    joined = salted_join(candidates, max_preference, ["entry_id"], left_id="bank_order")
    rejected_lines = _matched_lines(joined.filter("preference < highest"))
    return salted_join(
        candidates, rejected_lines, ["bank_order"], "anti", left_id="entry_id"
    )


def _match_daily_totals(
    members: DataFrame, lines: DataFrame, within_days: int
) -> DataFrame:
    """Match lines one-to-one with each group's daily total, in linear time."""
    group_keys = ["processed", *_BATCH_GROUP_KEYS]
    batches = members.groupBy(*group_keys).agg(
        F.min("entry_id").alias("first_entry"),
        F.sum("delta").try_cast(MONEY).alias("account_gain"),
        count("*").alias("entries"),
    )
    # The same entries can form a batch under several bases, so keep only the strongest.
    dedup_keys = ["account_gain", "first_entry"]
    distinct_batches = freeze(
        filter_valid_keys(batches.filter(col("entries") > 1), "account_gain")
        .groupBy(*dedup_keys)
        .agg(max_by(struct(*group_keys, "entries"), "strength").alias("set"))
        .select(*dedup_keys, "set.*")
    )
    totals = distinct_batches.select("account_gain", "processed", "first_entry")
    pairs = pair_off(lines, totals, within_days).toDF(
        "bank_order", *dedup_keys[::-1], "gap_days"
    )
    matched = freeze(pairs.join(distinct_batches, dedup_keys))
    candidates = salted_join(
        members, matched, group_keys, "inner", left_id="entry_id"
    ).withColumns(
        {"txn_date": date_add("processed", "gap_days"), "preference": col("strength")}
    )
    return _resolve_conflicts(freeze(candidates))


def _match_best_runs(
    members: DataFrame, lines: DataFrame, within_days: int
) -> DataFrame:
    """For each line, return the entries of the best contiguous run that sums to its amount."""
    sums = {"total": "delta", "place": lit(1)}
    with_totals = freeze(
        running_totals(members, sums, ["processed", "entry_id"], by=_BATCH_GROUP_KEYS)
    )
    clearing_dates = sequence(date_sub("txn_date", within_days), "txn_date")
    exploded_lines = lines.withColumn("first_day", explode(clearing_dates))
    targets = freeze(exploded_lines.select("first_day", "account_gain").distinct())

    by_end, by_amount = _attempts(with_totals, targets, within_days)
    run_totals = by_end.join(with_totals, [*_BATCH_GROUP_KEYS, "place"])
    run_totals = run_totals.withColumn(
        "account_gain", (col("total") - col("before")).try_cast(MONEY)
    )
    amount_matches = by_amount.join(with_totals, [*_BATCH_GROUP_KEYS, "total"]).filter(
        "place > first_place"
    )
    matching_runs = freeze(
        run_totals.join(targets, targets.columns, "semi").unionByName(amount_matches)
    )
    runs = salted_join(
        matching_runs,
        exploded_lines,
        targets.columns,
        "inner",
        left_id="entry_id",
        right_id="bank_order",
    ).filter("processed <= txn_date")
    # The hash tie-breaker spreads identical lines across runs, so they resolve in few iterations.
    preference = to_struct(
        strength="strength",
        compactness=datediff("first_day", "processed"),
        recency=datediff("processed", "txn_date"),
        lot=xxhash64("bank_order", "entry_id"),
        bank_order="bank_order",
    )
    run = struct(
        preference.alias("preference"), *_BATCH_GROUP_KEYS, "first_place", "place"
    )
    best_runs = (
        runs.groupBy(*lines.columns)
        .agg(F.max(run).alias("run"))
        .select(*lines.columns, "run.*")
        .withColumn("entries", col("place") - col("first_place") + 1)
        .withColumn("place", explode(sequence("first_place", "place")))
    )
    return best_runs.join(with_totals, [*_BATCH_GROUP_KEYS, "place"])


def _attempts(
    placed: DataFrame, wanted: DataFrame, within_days: int
) -> list[DataFrame]:
    """Generate candidate runs, keyed by end position (``place``) or by running ``total``.

    For each starting entry, try roughly the nearest sqrt(n) end positions, where n is the number of
    distinct line amounts in its clearing window. A run's absolute total grows with every entry, so
    this covers all amounts up to the total of the longest run tried. Beyond that, try either all
    remaining end positions or all larger amounts, whichever gives fewer candidates.
    """
    date_window = Window.partitionBy(*_BATCH_GROUP_KEYS).orderBy(unix_date("first_day"))
    starts = placed.select(
        *_BATCH_GROUP_KEYS,
        col("place").alias("first_place"),
        col("processed").alias("first_day"),
        (col("total") - col("delta")).alias("before"),
    )
    target_amount = col("account_gain")
    wanted = wanted.withColumns(
        {"inward": target_amount > 0, "band": _log2_bucket(target_amount)}
    )
    day_keys = ["first_day", "inward"]
    group_day_keys = [*_BATCH_GROUP_KEYS, "first_day"]
    bucket_counts = wanted.groupBy(*day_keys, "band").count()
    target_stats = bucket_counts.groupBy(*day_keys).agg(
        F.sum("count").alias("amounts"),
        collect_list(struct("band", "count")).alias("bands"),
    )
    search_bounds = freeze(
        starts.groupBy(*group_day_keys)
        .agg(F.max("first_place").alias("last"))
        .withColumn(
            "last", F.max("last").over(date_window.rangeBetween(0, within_days))
        )
        .join(target_stats, day_keys)
    )
    starts = salted_join(
        starts, search_bounds, group_day_keys, "inner", left_id="first_place"
    )
    near_end = least(col("first_place") + floor(sqrt("amounts")) - 1, "last")
    totals = placed.select(*_BATCH_GROUP_KEYS, col("place").alias("near"), "total")
    starts = freeze(
        starts.filter("last > first_place")
        .withColumn("near", near_end)
        .join(totals, [*_BATCH_GROUP_KEYS, "near"])
        .withColumn("settled", F.abs(col("total") - col("before")))
        .withColumn(
            "bands", F.filter("bands", lambda x: x["band"] >= _log2_bucket("settled"))
        )
    )
    n_larger = aggregate("bands", lit(0).cast("long"), lambda acc, x: acc + x["count"])
    search_by_amount = col("last") - col("near") > n_larger
    last_end = when(search_by_amount, col("near")).otherwise(col("last"))
    end_positions = explode(sequence(col("first_place") + 1, last_end)).alias("place")

    start_columns = [*group_day_keys, "first_place", "before"]
    bucket = explode("bands.band").alias("band")
    start_buckets = starts.filter(search_by_amount).select(
        *start_columns, "settled", bucket
    )
    amount_candidates = salted_join(
        start_buckets,
        wanted,
        [*day_keys, "band"],
        "inner",
        left_id="first_place",
        right_id="account_gain",
    ).filter(F.abs(target_amount) > col("settled"))
    return [
        starts.filter(last_end > col("first_place")).select(
            *start_columns, end_positions
        ),
        amount_candidates.select(
            *start_columns,
            target_amount,
            (col("before") + target_amount).alias("total"),
        ),
    ]


def _log2_bucket(amount: ColumnOrName) -> Column:
    """Return a bucket index that increases by one each time the absolute amount doubles."""
    return floor(log2(F.abs(amount)))


def _explode_batch_groups(unpaid: DataFrame) -> DataFrame:
    """Return one row per entry and basis; ``label`` identifies its group within a day and sign."""
    unpaid = unpaid.select(
        "entry_id",
        "processed",
        "delta",
        "category",
        (col("delta") > 0).alias("inward"),
        normalise_name("counterparty").alias("counterparty"),
        normalise_name("pay_method").alias("pay_method"),
    )
    run_key = struct("processed", "inward", "pay_method")
    with_previous = with_previous_values(
        unpaid, {"previous": run_key}, order=["entry_id"]
    )
    is_run_start = ~run_key.eqNullSafe(col("previous"))
    with_run_ids = running_totals(
        with_previous, {"run": is_run_start.cast("int")}, order=["entry_id"]
    )
    labels_weakest_first = {
        "same method": coalesce("pay_method", lit("")),
        "same method and category": to_json(struct("pay_method", "category")),
        "same counterparty": col("counterparty"),
        "written together": col("run").cast("string"),
    }
    basis_structs = [
        to_struct(strength=lit(strength), basis=lit(basis), label=short_key(label))
        for strength, (basis, label) in enumerate(labels_weakest_first.items())
    ]
    labelled = with_run_ids.select(
        "entry_id", "processed", "delta", "inward", inline(array(*basis_structs))
    )
    return filter_valid_keys(labelled, "label")
