"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from sluiceway.session import on_one_machine
from sluiceway.sources.filesystem import FileSystem, escape_glob

CHECKPOINT_SETTING = "spark.checkpoint.dir"

Materializer = Callable[[DataFrame], DataFrame]

_step_folder: ContextVar[str | None] = ContextVar("step_folder", default=None)


def scratch_folder(spark: SparkSession, label: str) -> str:
    """An unused path in the shared folder that the session names in ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder. Lazy results may still read what
    is written here, so outside a :func:`self_contained` step it stays; give it a retention rule.
    """
    return f"{_step_folder.get() or _scratch_root(spark)}/{label}-{uuid.uuid4().hex}"


def local_folder(spark: SparkSession, label: str) -> str:
    """Create a local directory and return its plain path, for code that cannot open Hadoop URIs.

    Uses :func:`scratch_folder` if it is on the local file system, otherwise a temporary directory.
    """
    scratch_path = scratch_folder(spark, label)
    scheme, _, path = (
        FileSystem(spark, scratch_path).qualified(scratch_path).partition(":")
    )
    if scheme != "file":
        return tempfile.mkdtemp(prefix=f"{label}-", dir=_local_root())
    Path(path).mkdir(parents=True)
    return path


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back.

    This computes it once and truncates its lineage. Parquet also gives the optimizer accurate size
    statistics and allows column pruning in later steps.
    """
    return _round_trip_parquet(rows, scratch_folder(rows.sparkSession, label))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like :func:`materialize` whose files are deleted when the context exits."""
    root = _scratch_root(spark)
    with FileSystem(spark, root).temporary_folder(root) as folder:
        yield lambda rows: _round_trip_parquet(rows, f"{folder}/{uuid.uuid4().hex}")


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield a materialized copy of ``rows`` in a dedicated :func:`workspace`."""
    with workspace(rows.sparkSession) as materializer:
        yield materializer(rows)


@contextmanager
def self_contained(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized in this context on exit. Lazy results must not outlive it."""
    root = _scratch_root(spark)
    with FileSystem(spark, root).temporary_folder(root) as folder:
        token = _step_folder.set(folder)
        try:
            yield
        finally:
            _step_folder.reset(token)


def _round_trip_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))


def _scratch_root(spark: SparkSession) -> str:
    shared_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir and not on_one_machine(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return f"{(shared_dir or _local_root()).rstrip('/')}/sluiceway"


@cache
def _local_root() -> str:
    return tempfile.mkdtemp(prefix="sluiceway-")
