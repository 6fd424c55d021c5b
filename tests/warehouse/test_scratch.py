from pathlib import Path

import pytest

from sluiceway import scratch
from tests.support.frames import count_row_occurrences


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(3), "numbers")
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        file.startswith(f"file://{checkpoint_dir}/")
        for file in materialized_df.inputFiles()
    )
    assert set(count_row_occurrences(materialized_df, "id")) == {0, 1, 2}


def test_materialized_context_deletes_only_its_own_files(spark):
    source_df = scratch.materialize(spark.range(3), "numbers")
    with scratch.materialized(source_df) as temp_df:
        files = [Path(file.removeprefix("file://")) for file in temp_df.inputFiles()]
        assert all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert source_df.count() == 3


def test_scratch_folder_requires_shared_storage_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "spark.unset")
    monkeypatch.setattr(scratch, "on_one_machine", lambda _spark: False)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="all executors share"):
        scratch.scratch_folder(spark, "anything")
