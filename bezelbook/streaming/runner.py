"""Write a stream to a store with exactly-once semantics."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from bezelbook.session import default_settings
from bezelbook.sinks.store import Store
from bezelbook.staging import stage, staging_scope

_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_stream(
    stream_df: DataFrame,
    store: Store,
    transform_batch: Callable[[DataFrame], Mapping[str, DataFrame]] | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Commit each micro-batch to the store as one run.

    New and updated rows are upserted into the store's index table, unless `transform_batch` is
    given to map them to output tables. Each run is labelled with its batch ID, so replaying a
    batch after a restart is idempotent. The checkpoint is kept under the store root, so a
    restarted stream resumes where it stopped.

    Without a trigger `interval`, such as '1 minute', the stream processes available data and stops.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch {batch_id}"
        if store.last_label() == label:
            # A replayed batch must still be evaluated to advance the streaming state.
            batch_df.write.format("noop").mode("append").save()
        elif transform_batch is None:
            store.append({store.index: batch_df}, label)
        else:
            with staging_scope(store.spark):
                store.append(transform_batch(stage(batch_df, store.spark)), label)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with default_settings(
        stream_df.sparkSession, _streaming_defaults(stream_df.sparkSession)
    ):
        query = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(commit_batch)
            .option("checkpointLocation", f"{store.root}/_checkpoint")
            .trigger(**trigger)
            .start()
        )
    if interval is None:
        query.awaitTermination()
    return query


def _streaming_defaults(spark: SparkSession) -> dict[str, str]:
    """Return the default streaming settings. A query copies the session config when it starts."""
    return {
        f"{_STATE_STORE}.providerClass": _ROCKSDB,
        f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        # This check catches watermark issues in chained stateful operators; we use no watermarks.
        "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false",
    }
