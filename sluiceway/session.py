"""SparkSession creation and session-level utilities."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of each expression slows down planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Loads repeat the same query plans. These two settings let them reuse generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

MAX_CONCURRENT_STEPS = 8


def build_session(
    app_name: str, settings: Mapping[str, Any] | None = None
) -> SparkSession:
    """Get or create a batch session. Resource sizing is left to ``spark-submit`` or ``settings``."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**BATCH_SETTINGS, **(settings or {})}).getOrCreate()


def on_one_machine(spark: SparkSession) -> bool:
    """Return whether the driver and all executors run on this machine."""
    return spark.conf.get("spark.master").startswith("local")


def is_single_jvm(spark: SparkSession) -> bool:
    """Return whether all of the session's work runs in a single JVM."""
    return spark.conf.get("spark.master").partition("[")[0] == "local"


def run_in_background(spark: SparkSession, step: Callable[[], Any]) -> Future:
    """Run a step in a background thread that inherits the caller's job group and scheduler pool."""
    pool = ThreadPoolExecutor(1)
    future = pool.submit(inheritable_thread_target(spark)(step))
    pool.shutdown(wait=False)
    return future


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently to make use of otherwise idle cores."""
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def max_partition_bytes(spark: SparkSession) -> int:
    """The most bytes of a file that a task should read: ``spark.sql.files.maxPartitionBytes``."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate. For a plain scan, this is the total file size."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame, growth_factor: int = 1) -> bool:
    """Whether ``growth`` times the estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) * growth_factor <= threshold


def with_fixed_partitions(df: DataFrame) -> DataFrame:
    """Plan a scan once, so later jobs use the same file splits even if the executor count changes."""
    spark = df.sparkSession
    planned_jdf = spark._jsparkSession.createDataFrame(
        df._jdf.toDF().rdd(), df._jdf.schema()
    )
    return DataFrame(planned_jdf, spark)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. one row per load. Uses Arrow to avoid launching tasks."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct_type)), struct_type
    )
