"""Exactly-once stream processing with deduplication by record ID."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lossrun.runtime import materialise, scratch_scope
from lossrun.sources.store import Store

_STATE_STORE_OPTION = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_ROCKSDB_OPTIONS = {
    _STATE_STORE_OPTION: _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would cost an extra lookup for each new ID.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# A streaming query copies the session config on startup, so start queries one at a time.
_query_start_lock = threading.Lock()


def consume(
    stream_df: DataFrame,
    id_column: str,
    store: Store,
    handler: Callable[[DataFrame, int], None],
    every: str | None = None,
) -> None:
    """Call ``handler(batch_df, batch_id)`` on each deduplicated micro-batch since the last run.

    If ``every`` is a trigger interval such as "10 seconds", run until the query is stopped.

    Records and their duplicates can arrive arbitrarily late, so no watermark is safe. Seen IDs
    are kept in state, which is partitioned by ID and checkpointed in ``store``. On restart, Spark
    replays the last batch with the same ID, so ``handler`` must be idempotent per batch ID.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialise the batch so state is updated only once, however often the handler reads it.
        # This also moves it back to the job's session, where adaptive query execution is enabled.
        with scratch_scope(store.spark):
            handler(materialise(batch_df, read_in=store.spark), batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.dropDuplicates([id_column])
        .writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{store.root}/checkpoint")
        .trigger(**trigger)
    )
    with _query_start_lock, _use_rocksdb_state_store(store.spark):
        query = writer.start()
    query.awaitTermination()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB unless a state store is configured, as the seen IDs would outgrow the heap."""
    if spark.conf.get(_STATE_STORE_OPTION, None):
        yield
        return
    unset_options = [
        option for option in _ROCKSDB_OPTIONS if spark.conf.get(option, None) is None
    ]
    for option in unset_options:
        spark.conf.set(option, _ROCKSDB_OPTIONS[option])
    try:
        yield
    finally:
        for option in unset_options:
            spark.conf.unset(option)
