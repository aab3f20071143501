"""Starting streaming queries and keyed upserts from micro-batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from ledgerlake.operators.merge import apply_version

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Keep large streaming state on local disk (RocksDB) unless the session chose a provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def run_available(writer: DataStreamWriter, checkpoint: str, stop_after_batches: int | None = None) -> None:
    """Process all data that has arrived, then stop.

    ``stop_after_batches`` stops early (after that many micro-batches) to simulate an
    interruption; the checkpoint lets the next run resume where this one stopped.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    if stop_after_batches is None:
        query.awaitTermination()
        return
    while query.isActive:
        progress = query.recentProgress
        done = sum(1 for p in progress if p.get("numInputRows", 0) > 0)
        if done >= stop_after_batches:
            query.stop()
            break
        query.awaitTermination(0.2)
    query.awaitTermination()


def versioned_upsert(path: str, merge: Callable[[DataFrame | None, DataFrame], DataFrame]):
    """A ``foreachBatch`` function merging each micro-batch into a versioned table.

    Batch ``n`` writes version ``n`` from the newest version below it, so a batch
    re-executed after a restart rewrites the same version and nothing doubles.
    """

    def upsert(batch: DataFrame, batch_id: int) -> None:
        apply_version(batch.sparkSession, path, int(batch_id), batch, merge)

    return upsert
