"""Keyed Parquet tables with atomic batch upserts."""

import math
import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, equal_null, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from daybook.operators.sieve import sift
from daybook.operators.skew import will_be_broadcast
from daybook.sources import folders

_PART_NAME_PATTERN = re.compile(r"batches-(\d+)-(\d+)-[0-9a-f]+(?:-in-(\d+))?")

# Target bucket size. Larger parts are hash-partitioned into a power-of-two number of buckets.
BUCKET_BYTES = 16 << 20
_MAX_BUCKETS = 1 << 16


class _Part(NamedTuple):
    """A folder holding the net changes of batches ``first`` through ``last``."""

    first: int
    last: int
    path: str
    buckets: int = 1


class StoredTable:
    """A merge-on-read table with one row per key, where each batch writes only changed rows.

    Each batch is written to its own folder (a part), which becomes visible once Spark commits it,
    so an interrupted write leaves the table at its last complete batch. Reads return the latest
    row for each key. Compaction runs when there are more than ``max_parts`` parts.

    With ``bucket_by``, large parts are split into buckets, so a small batch can look up its rows
    without a full table scan. The ``bucket_by`` values must never change for a given key.

    Only one writer at a time is supported. Files are never overwritten or deleted; see
    ``superseded`` for the paths that a retention job may remove.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: StructType | None = None,
        max_parts: int = 16,
        bucket_by: Sequence[str] = (),
    ) -> None:
        """``schema`` is only needed to read the empty table before its first batch."""
        self._spark = spark
        self._path = str(path)
        self._keys = list(keys)
        self._schema = schema
        self._max_parts = max_parts
        self._bucket_by = list(bucket_by)

    @property
    def version(self) -> int:
        """The number of the last committed batch, or -1 if there is none."""
        return _last_batch(self._live_parts())

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return self.version >= 0

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later batches.

        With ``near``, prune the buckets that none of its rows hash to.
        """
        parts = self._live_parts()
        if not parts and self._schema is None:
            raise FileNotFoundError(f"Nothing has been stored at {self._path}")
        bucket_ids = None
        if near is not None and any(part.buckets > 1 for part in parts):
            buckets_df = near.select(self._bucket(_MAX_BUCKETS)).distinct()
            bucket_ids = [row[0] for row in buckets_df.collect()]
        latest_df = self._newest_rows(parts, bucket_ids)
        return latest_df.filter(~col("_deleted")).drop("_version", "_deleted")

    def create(self, df: DataFrame) -> None:
        """Write the initial rows as batch 0, unless the table already exists."""
        self.upsert(df, version=0)

    def upsert(
        self,
        df: DataFrame,
        version: int | None = None,
        delete_where: Column | None = None,
    ) -> bool:
        """Upsert rows by key, deleting the keys of rows that match ``delete_where``.

        A ``version`` at or below the current version is treated as a replay: nothing is written
        and ``False`` is returned.
        """
        parts = self._live_parts()
        next_version = _last_batch(parts) + 1
        version = next_version if version is None else version
        if version < next_version:
            return False
        is_deleted = (
            lit(False) if delete_where is None else delete_where.eqNullSafe(True)
        )
        metadata_columns = {
            "_version": lit(version).cast("long"),
            "_deleted": is_deleted,
        }
        part = self._write(df.withColumns(metadata_columns), next_version, version)
        self._schema = df.schema
        # The size is only known after the write, so a large batch is rewritten into buckets.
        if (
            num_buckets := self._buckets_for(
                folders.get_size_bytes(self._spark, part.path)
            )
        ) > 1:
            self._write(self._scan([part]), next_version, version, num_buckets)
        if len(parts) >= self._max_parts:
            self._compact()
        return True

    def superseded(self) -> list[str]:
        """Return the paths that new readers no longer use: compacted parts and failed batches."""
        live_parts = self._live_parts()
        unused_parts = [part for part in self._parts() if part not in live_parts]
        return [
            part.path for part in unused_parts if part.last <= _last_batch(live_parts)
        ]

    def _compact(self) -> None:
        """Merge the latest parts, stopping at one that is larger than all later parts combined.

        A large table is therefore rewritten only once its accumulated changes reach its own size.
        """
        *older_parts, previous, latest = self._live_parts()
        parts_to_merge = [previous, latest]
        size = sum(
            folders.get_size_bytes(self._spark, part.path) for part in parts_to_merge
        )
        while (
            older_parts
            and (next_size := folders.get_size_bytes(self._spark, older_parts[-1].path))
            <= size
        ):
            parts_to_merge.insert(0, older_parts.pop())
            size += next_size
        merged_df = self._newest_rows(parts_to_merge)
        # Keep tombstones as long as an older part may still contain the key.
        merged_df = merged_df if older_parts else merged_df.filter(~col("_deleted"))
        self._write(
            merged_df, parts_to_merge[0].first, latest.last, self._buckets_for(size)
        )

    def _buckets_for(self, size: int) -> int:
        if not self._bucket_by or size <= BUCKET_BYTES:
            return 1
        return min(2 ** math.ceil(math.log2(size / BUCKET_BYTES)), _MAX_BUCKETS)

    def _bucket(self, num_buckets: int) -> Column:
        values = [col(name).cast("string") for name in self._bucket_by]
        return pmod(xxhash64(*values), lit(num_buckets))

    def _parts(self) -> list[_Part]:
        matches = map(
            _PART_NAME_PATTERN.fullmatch, folders.list_names(self._spark, self._path)
        )
        return [
            _Part(
                int(match[1]),
                int(match[2]),
                folders.child(self._path, match[0]),
                int(match[3] or 1),
            )
            for match in matches
            if match
        ]

    def _live_parts(self) -> list[_Part]:
        """Return the minimal set of committed parts that covers every batch, oldest first."""
        live_parts = []
        for part in sorted(
            self._parts(), key=lambda part: (-part.last, part.first, -part.buckets)
        ):
            is_needed = not live_parts or part.last < live_parts[0].first
            if is_needed and folders.is_committed(self._spark, part.path):
                live_parts.insert(0, part)
        return live_parts

    def _newest_rows(
        self, parts: Sequence[_Part], bucket_ids: list[int] | None = None
    ) -> DataFrame:
        all_versions_df = self._scan(parts, bucket_ids)
        if len(parts) <= 1:
            return all_versions_df
        updates_df = self._scan(parts[1:], bucket_ids)
        latest_versions_df = updates_df.groupBy(*self._keys).agg(
            F.max("_version").alias("_last")
        )
        key_conditions = [equal_null(f"old.{key}", f"new.{key}") for key in self._keys]
        is_superseded = [*key_conditions, col("_version") < col("_last")]

        def drop_superseded(df: DataFrame) -> DataFrame:
            return df.alias("old").join(
                latest_versions_df.alias("new"), is_superseded, "anti"
            )

        if will_be_broadcast(latest_versions_df):
            return drop_superseded(all_versions_df)
        # Shuffle only the rows that a later part may have superseded.
        candidates_df, unchanged_df = sift(
            self._scan(parts[:-1], bucket_ids), updates_df, self._keys
        )
        return (
            drop_superseded(candidates_df)
            .union(unchanged_df)
            .union(self._scan(parts[-1:], bucket_ids))
        )

    def _scan(
        self, parts: Sequence[_Part], bucket_ids: list[int] | None = None
    ) -> DataFrame:
        reader = self._spark.read.option("recursiveFileLookup", "true")
        if self._schema is None:
            self._schema = (
                reader.parquet(parts[-1].path).drop("_version", "_deleted").schema
            )
        file_schema = (
            StructType(list(self._schema))
            .add("_version", "long")
            .add("_deleted", "boolean")
        )
        paths = [path for part in parts for path in self._paths(part, bucket_ids)]
        return reader.schema(file_schema).parquet(*paths)

    def _paths(self, part: _Part, bucket_ids: list[int] | None) -> list[str]:
        if bucket_ids is None or part.buckets == 1:
            return [part.path]
        requested_dirs = {
            f"key_bucket={bucket_id % part.buckets}" for bucket_id in bucket_ids
        }
        existing_dirs = requested_dirs.intersection(
            folders.list_names(self._spark, part.path)
        )
        return [folders.child(part.path, name) for name in sorted(existing_dirs)]

    def _write(
        self, df: DataFrame, first_batch: int, last_batch: int, num_buckets: int = 1
    ) -> _Part:
        name = f"batches-{first_batch:08}-{last_batch:08}-{uuid.uuid4().hex}-in-{num_buckets}"
        writer = df.write
        if num_buckets > 1:
            # Rebalance so that a bucket skewed by a hot key is split across several tasks.
            bucketed_df = df.withColumn("key_bucket", self._bucket(num_buckets))
            bucketed_df = bucketed_df.hint("rebalance", "key_bucket")
            sorted_df = bucketed_df.sortWithinPartitions("key_bucket", *self._bucket_by)
            writer = sorted_df.write.partitionBy("key_bucket")
        part = _Part(
            first_batch, last_batch, folders.child(self._path, name), num_buckets
        )
        writer.options(**folders.SUCCESS_MARKER_OPTIONS).parquet(part.path)
        return part


def _last_batch(parts: Sequence[_Part]) -> int:
    return parts[-1].last if parts else -1
