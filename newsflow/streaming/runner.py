"""Helpers for starting streaming queries: checkpoint, trigger, state store and micro-batch handler setup."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from newsflow.scratch import scratch_scope
from newsflow.session import session_settings

# State is unbounded without a watermark, so store it on disk (RocksDB) rather than on the heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_AQE_ENABLED_SETTING = "spark.sql.adaptive.enabled"


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger interval for a streaming query.

    Without an ``interval``, such as ``"120 seconds"``, the query processes all available data and stops.
    """

    checkpoint: str
    interval: str | None = None


def start(
    spark: SparkSession, writer: DataStreamWriter, run_config: StreamRun
) -> StreamingQuery:
    trigger = (
        {"processingTime": run_config.interval}
        if run_config.interval
        else {"availableNow": True}
    )
    missing_defaults = {
        name: value
        for name, value in _STATE_DEFAULTS.items()
        if spark.conf.get(name, None) is None
    }
    with session_settings(spark, missing_defaults):
        return (
            writer.option("checkpointLocation", run_config.checkpoint)
            .trigger(**trigger)
            .start()
        )


def start_foreach_batch(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    run_config: StreamRun,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``handler(batch_df, batch_id)`` for each micro-batch. The same batch is replayed after a failure.

    Spark disables adaptive query execution (AQE) for stateful streams. The handler's batch queries rely on AQE
    for skewed joins, so the caller's setting is restored for it. Its scratch tables are dropped when it exits.
    """
    spark = stream_df.sparkSession
    aqe_settings = {_AQE_ENABLED_SETTING: spark.conf.get(_AQE_ENABLED_SETTING)}

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with session_settings(batch_df.sparkSession, aqe_settings), scratch_scope():
            handler(batch_df, batch_id)

    return start(
        spark,
        stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        run_config,
    )
