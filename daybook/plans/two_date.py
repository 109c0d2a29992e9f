"""Entry points for the two-date accounts: the full pipeline and its individual steps."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daybook.accounts import reconciliation, two_date
from daybook.concurrency import for_each
from daybook.operators.selection import filter_valid_keys
from daybook.operators.skew import ensure_parallelism
from daybook.period import Period
from daybook.plans.books import BOOKS, read_books
from daybook.policy import TWO_DATE_YEAR, Patterns
from daybook.sources.reports import Report, Reports, publish_parts
from daybook.sources.tables import require_columns
from daybook.sources.workspace import resolve_output_folder, staging


def full_accounting_run(
    spark: SparkSession,
    data_dir: str,
    period: Period = TWO_DATE_YEAR,
    as_of: date | None = None,
    strict: bool = True,
    output_dir: str | None = None,
    patterns: Patterns = Patterns(),
) -> DataFrame:
    """Write the two-date accounts' three checks, ledger and four reports; return their manifest.

    Balances are computed at ``as_of``, which defaults to the end of the period. In strict mode the
    run fails before writing anything unless both tables contain the same bank ids.
    """
    as_of = as_of or period.end
    require_columns(spark, data_dir, BOOKS)
    cash_book, statement = read_books(spark, data_dir)
    typed_dfs = [
        two_date.unsigned_entries(ensure_parallelism(cash_book, "entry_id")),
        two_date.unsigned_statement(ensure_parallelism(statement, "bank_order")),
    ]
    # Stage intermediate results so that parsing, bank id counts and the join each run only once.
    with staging(spark) as stage:
        entries, lines = for_each(spark, stage, typed_dfs)
        linked = filter_valid_keys(lines, "bank_id")
        dates = two_date.bill_dates(
            two_date.term_bills(entries, patterns.term_bill), linked
        )
        id_stats, dates = for_each(
            spark, stage, [two_date.aggregate_by_bank_id(entries, lines), dates]
        )
        unmatched_ids = reconciliation.unshared_bank_ids(id_stats, strict)

        def build_check_reports() -> Reports:
            repeated_id_rows = reconciliation.rows_sharing_bank_ids(
                entries, lines, id_stats
            )
            return {
                "bank_id_set_check": Report(unmatched_ids),
                "repeated_bank_ids": Report(repeated_id_rows),
                "ledger_excess_check": Report(
                    two_date.reconcile_excess(id_stats), "error"
                ),
            }

        def build_account_reports() -> Reports:
            transfers = stage(
                two_date.prepare_transfers(entries, linked, dates, counts=id_stats)
            )
            return {
                "transfer_ledger": Report(
                    transfers.select(*two_date.TRANSFER_COLUMNS), "amount"
                ),
                "category_net": Report(
                    two_date.net_by_category(transfers, period), "net"
                ),
                "matched_bank_balance": Report(
                    two_date.last_balance(transfers, as_of), "balance"
                ),
                "receivables": Report(two_date.receivables(transfers, as_of), "amount"),
                "liabilities": Report(two_date.liabilities(transfers, as_of), "amount"),
            }

        folder = resolve_output_folder(spark, output_dir, "two-date-accounts")
        return publish_parts(
            spark, [build_account_reports, build_check_reports], folder
        )


def lenient_accounting_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the pipeline for the default year, reporting unmatched bank ids instead of failing."""
    return full_accounting_run(spark, data_dir, strict=False, output_dir=output_dir)


def entry_bank_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each entry to its statement lines, parsing amounts as unsigned."""
    joined = two_date.transfer_date(
        two_date.join_bank_lines(*_read_unsigned_books(spark, data_dir))
    )
    return joined.select(
        "entry_id",
        "bank_order",
        "bank_id",
        "amount",
        "ledger_delta",
        "txn_date",
        "bank_delta",
        "balance",
        "provisional_date",
    )


def ledger_excess_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bank ids whose cash book total exceeds the amount on their first statement line."""
    return two_date.reconcile_excess(
        two_date.aggregate_by_bank_id(*_read_unsigned_books(spark, data_dir))
    )


def term_bill_dates(
    spark: SparkSession, data_dir: str, patterns: Patterns = Patterns()
) -> DataFrame:
    """Return the dates on which the college presented a term bill."""
    entries, lines = _read_unsigned_books(spark, data_dir)
    return two_date.bill_dates(two_date.term_bills(entries, patterns.term_bill), lines)


def next_bill_assignment(
    spark: SparkSession, data_dir: str, patterns: Patterns = Patterns()
) -> DataFrame:
    """Assign each entry charged to the college account to the term bill that settles it."""
    entries, lines = _read_unsigned_books(spark, data_dir)
    dates = two_date.bill_dates(two_date.term_bills(entries, patterns.term_bill), lines)
    return two_date.charged_to_bills(entries, dates).select(
        "entry_id", "processed", "bill_date"
    )


def transfer_ledger(
    spark: SparkSession,
    data_dir: str,
    keep_bank_date: bool = False,
    patterns: Patterns = Patterns(),
) -> DataFrame:
    """Return each entry with its incurred date and transfer date."""
    entries, lines = _read_unsigned_books(spark, data_dir)
    dates = two_date.bill_dates(two_date.term_bills(entries, patterns.term_bill), lines)
    transfers = two_date.prepare_transfers(entries, lines, dates, keep_bank_date)
    return transfers.select(*two_date.TRANSFER_COLUMNS)


def category_net(
    spark: SparkSession, data_dir: str, period: Period = TWO_DATE_YEAR
) -> DataFrame:
    """Return the period's income, expenditure and net result per category, by date incurred."""
    return two_date.category_net(*_read_unsigned_books(spark, data_dir), period)


def matched_bank_balance(
    spark: SparkSession, data_dir: str, as_of: date = TWO_DATE_YEAR.end
) -> DataFrame:
    """Return the bank balance at ``as_of``, from the last statement line linked to an entry."""
    return two_date.matched_balance(*_read_unsigned_books(spark, data_dir), as_of)


def receivables_and_liabilities(
    spark: SparkSession,
    data_dir: str,
    as_of: date = TWO_DATE_YEAR.end,
    patterns: Patterns = Patterns(),
) -> DataFrame:
    """Return income and expenditure incurred but not yet transferred at ``as_of``."""
    return two_date.outstanding(
        transfer_ledger(spark, data_dir, patterns=patterns), as_of
    )


def term_bill_reconciliation(
    spark: SparkSession, data_dir: str, patterns: Patterns = Patterns()
) -> DataFrame:
    """Compare each term bill with the total of the entries charged to it."""
    return two_date.reconcile_term_bills(
        *read_books(spark, data_dir), patterns.term_bill
    )


def ledger_rule_differences(
    spark: SparkSession, data_dir: str, patterns: Patterns = Patterns()
) -> DataFrame:
    """Return the entries that cause the annual and two-date accounts to differ."""
    cash_book, statement = read_books(spark, data_dir)
    cash_book = ensure_parallelism(cash_book, "entry_id")
    return two_date.rule_differences(cash_book, statement, patterns.term_bill)


def _read_unsigned_books(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    cash_book, statement = read_books(spark, data_dir)
    entries = two_date.unsigned_entries(ensure_parallelism(cash_book, "entry_id"))
    return entries, two_date.unsigned_lines(statement)
