"""Write streams to stored tables with exactly-once semantics.

Micro-batch n is committed as version n + 1 of each table it writes to. On restart, Spark replays
the last micro-batch, and any table that already has that version skips the write.
"""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from daybook.sources import folders
from daybook.sources.stored import StoredTable

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_SETTINGS = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_settings_lock = threading.Lock()


@dataclass(frozen=True)
class LiveResult:
    """A streaming query and a function to ``read`` its result as of the last completed batch."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def when_finished(self) -> DataFrame:
        """Wait for a query started without ``every`` to terminate, then return its result."""
        self.query.awaitTermination()
        return self.read()


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    job_dir: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch and its table version.

    ``every`` is a trigger interval such as ``"1 minute"``. Without it, the query processes all
    available data and then stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(lambda batch_df, batch_id: process_batch(batch_df, batch_id + 1))
        .option("checkpointLocation", folders.child(job_dir, "checkpoint"))
        .trigger(**trigger)
    )
    with _use_rocksdb_state_store(stream_df.sparkSession):
        return writer.start()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily default to the RocksDB state store, without overriding explicit session config.

    Late rows are never dropped, so state grows with the number of keys and must stay off-heap.
    A query copies the config when it starts, so the session config can be restored on exit.
    """
    with _settings_lock:
        unset_keys = [
            key for key in _ROCKSDB_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, _ROCKSDB_SETTINGS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def create_table_like(
    df: DataFrame,
    job_dir: str,
    name: str,
    keys: Sequence[str],
    bucket_by: Sequence[str] = (),
) -> StoredTable:
    """Return a stored table with the schema of ``df``. It reads as empty before its first batch."""
    path = folders.child(job_dir, name)
    return StoredTable(df.sparkSession, path, keys, df.schema, bucket_by=bucket_by)


def upsert_aggregate_stream(
    aggregate_df: DataFrame,
    keys: Sequence[str],
    job_dir: str,
    every: str | None,
    delete_where: Column | None = None,
) -> LiveResult:
    """Materialize a streaming aggregate by upserting changed groups into a stored table."""
    result_table = create_table_like(aggregate_df, job_dir, "result", keys)

    def upsert_batch(updates_df: DataFrame, version: int) -> None:
        if not result_table.upsert(updates_df, version, delete_where):
            # Spark only updates the aggregation state if the batch is executed, even on replay.
            updates_df.write.format("noop").mode("append").save()

    return LiveResult(
        start(aggregate_df, upsert_batch, job_dir, every), result_table.read
    )
