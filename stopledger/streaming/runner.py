"""Run a streaming query with a durable checkpoint and await its termination."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from stopledger.workspace import is_local, releasing_scratch

# State never expires, so use RocksDB instead of Spark's default state store, which keeps it on the JVM heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def run_stream(
    df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    folder: str,
    poll_seconds: int | None,
) -> None:
    """Call ``write_batch`` on each micro-batch until all available files are processed, or indefinitely if polling.

    The last batch may be replayed with the same ID after a restart, so ``write_batch`` must be idempotent.
    Intermediate tables are deleted after each batch so that a long-running stream does not exhaust storage.
    """

    def write_and_clean_up(batch: DataFrame, batch_id: int) -> None:
        with releasing_scratch(batch.sparkSession):
            write_batch(batch, batch_id)

    trigger = (
        {"processingTime": f"{poll_seconds} seconds"}
        if poll_seconds
        else {"availableNow": True}
    )
    writer = (
        df.writeStream.outputMode("update")
        .foreachBatch(write_and_clean_up)
        .trigger(**trigger)
    )
    with _with_default_settings(
        df.sparkSession, _get_state_store_settings(df.sparkSession)
    ):
        query = writer.option("checkpointLocation", f"{folder}/checkpoint").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _get_state_store_settings(spark: SparkSession) -> dict[str, str]:
    """Use one shuffle partition per core in local mode, since each opens a state store and is never coalesced."""
    local_settings = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    return (
        STATE_STORE_SETTINGS | local_settings
        if is_local(spark)
        else STATE_STORE_SETTINGS
    )


@contextmanager
def _with_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are unset in the session. A query retains the config it was started with."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
