"""Run streaming jobs until all available data is processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from sluiceway.scratch import self_contained
from sluiceway.warehouse import Warehouse

BatchHandler = Callable[[DataFrame, int], None]


def drain(
    stream_df: DataFrame,
    job_name: str,
    warehouse: Warehouse,
    handler: BatchHandler,
    output_mode: str = "append",
) -> None:
    """Process all data that arrived since the last run in micro-batches, then stop the query.

    The checkpoint is stored in the warehouse, alongside the tables whose progress it tracks.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with self_contained(warehouse.spark):
            handler(batch_df, batch_id)

    query = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.location}/checkpoints/{job_name}")
        .trigger(availableNow=True)
        .foreachBatch(process_batch)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
