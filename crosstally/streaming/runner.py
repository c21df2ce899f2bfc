"""Start streaming queries that apply each micro-batch to persisted tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from crosstally.session import temporary_settings
from crosstally.workspace import read_table, scratch_folder

# For state that grows with key cardinality: store it on executor disk and checkpoint only each micro-batch's changes.
LARGE_STATE = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    stream: DataFrame,
    apply: Callable[[DataFrame], object],
    checkpoint: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``apply`` on each micro-batch. It must be idempotent, because Spark replays an interrupted batch.

    Without a trigger ``interval`` such as ``"10 minutes"``, the query processes the available data and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
    )
    return writer.foreachBatch(lambda batch_df, _: apply(batch_df)).start()


def start_update_stream(
    aggregated_df: DataFrame,
    apply: Callable[[DataFrame], object],
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start an aggregation in update mode with `LARGE_STATE`, passing each micro-batch's updated groups to ``apply``.

    Each batch is staged to Parquet, because every action on the batch itself would recompute the state update. It is
    read back in the caller's session, because Spark disables adaptive query execution in a stateful stream's session.
    """

    def apply_staged(batch_df: DataFrame) -> None:
        with scratch_folder(aggregated_df.sparkSession) as folder:
            batch_df.write.parquet(folder)
            apply(read_table(aggregated_df.sparkSession, folder, batch_df.schema))

    with temporary_settings(aggregated_df.sparkSession, LARGE_STATE):
        return start(aggregated_df, apply_staged, checkpoint, interval, "update")
