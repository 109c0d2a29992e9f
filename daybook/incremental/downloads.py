"""Incremental merging of overlapping bank downloads into one deduplicated statement."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, min_by, when

from daybook.accounts.ledger import BANK_COLUMNS, prepare_bank
from daybook.operators.joins import salted_join
from daybook.operators.selection import filter_to_batch_range
from daybook.operators.totals import union_tables
from daybook.sources.stored import StoredTable
from daybook.sources.workspace import freeze

# Lines are duplicates if they have a non-null balance and match on all of these columns.
_DEDUP_KEYS = ["balance", "txn_date", "txn_description", "account_gain"]


class StoredStatement:
    """Persisted bank statement, deduplicated across downloads.

    Each duplicate group keeps the line with the lowest ``bank_order`` and the group's row count.
    The other lines are stored as tombstones keyed by ``bank_order``, so reloads can be detected.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = StoredTable(spark, path, ["bank_order"])

    def merge(self, download: DataFrame) -> None:
        """Merge a raw or typed download. Downloads may arrive in any order."""
        lines = (
            prepare_bank(download)
            .withColumn("copies", lit(1).cast("bigint"))
            .distinct()
        )
        if self.table.exists():
            existing = filter_to_batch_range(self.table.read(), download, "bank_order")
            new_lines = freeze(lines.join(existing, "bank_order", "anti"))
            lines = new_lines.unionByName(self._originals_of(new_lines))
        lines = freeze(lines)
        deduplicated = freeze(_merge_duplicates(lines))
        tombstones = lines.join(deduplicated, "bank_order", "anti").select(
            "bank_order", lit(0).alias("copies")
        )
        self.table.upsert(union_tables([deduplicated, tombstones]))

    def read(self) -> DataFrame:
        """Return the deduplicated lines, with each line's occurrence count in ``copies``."""
        return self.table.read().filter(col("copies") > 0)

    def _originals_of(self, lines: DataFrame) -> DataFrame:
        """Return the stored lines that match the given lines on the deduplication keys."""
        incoming_keys = (
            lines.filter(isnotnull("balance")).select(*_DEDUP_KEYS).distinct()
        )
        candidates = filter_to_batch_range(self.read(), lines, "txn_date")
        return salted_join(
            candidates, incoming_keys, _DEDUP_KEYS, "semi", nulls_match=True
        )


def deduplicate_statement(statement: DataFrame) -> DataFrame:
    """Deduplicate a raw statement, keeping the first line of each duplicate group."""
    first_lines = _merge_duplicates(
        prepare_bank(statement).withColumn("copies", lit(1))
    )
    return statement.join(first_lines, "bank_order", "semi")


def _merge_duplicates(lines: DataFrame) -> DataFrame:
    null_balance_key = when(isnull("balance"), col("bank_order"))
    merged = lines.groupBy(*_DEDUP_KEYS, null_balance_key).agg(
        F.min("bank_order").alias("bank_order"),
        min_by("bank_id", "bank_order").alias("bank_id"),
        F.sum("copies").alias("copies"),
    )
    return merged.select(*BANK_COLUMNS, "copies")
