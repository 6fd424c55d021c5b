"""Read staged Parquet files as a streaming source."""

import math

from pyspark.sql import DataFrame, SparkSession

from sluiceway.dataset import Dataset
from sluiceway.operators.schema import select_declared_columns
from sluiceway.scratch import scratch_folder
from sluiceway.session import estimated_bytes
from sluiceway.sources.landing import MAX_FILE_AGE
from sluiceway.telemetry import TELEMETRY
from sluiceway.warehouse.schemas import staging_spec

REPLAY_BATCHES = 3
MAX_BATCH_BYTES = 64 << 30


def read_inbox(
    spark: SparkSession, path: str, files_per_batch: int, dataset: Dataset = TELEMETRY
) -> DataFrame:
    """Stream Parquet files from a directory using the declared staging schema."""
    reader = spark.readStream.schema(staging_spec(dataset).schema)
    reader.options(maxFilesPerTrigger=files_per_batch, maxFileAge=MAX_FILE_AGE)
    return select_declared_columns(reader.parquet(path), dataset)


def replay(
    spark: SparkSession,
    path: str,
    num_batches: int = REPLAY_BATCHES,
    dataset: Dataset = TELEMETRY,
) -> DataFrame:
    """Replay a staged Parquet table as a stream of ``num_batches`` micro-batches.

    The batch count is raised if needed to limit each batch to about 64 GB. Batches consist of whole
    files, so a table with too few files is first copied into smaller ones.
    """
    df = spark.read.parquet(path)
    if len(df.inputFiles()) < num_batches:
        df = select_declared_columns(df, dataset)
        path = scratch_folder(spark, "inbox")
        rows_per_file = math.ceil(
            df.count() / (num_batches * spark.sparkContext.defaultParallelism)
        )
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
        df = spark.read.schema(df.schema).parquet(path)
    num_batches = max(num_batches, math.ceil(estimated_bytes(df) / MAX_BATCH_BYTES))
    return read_inbox(
        spark, path, max(math.ceil(len(df.inputFiles()) / num_batches), 1), dataset
    )
