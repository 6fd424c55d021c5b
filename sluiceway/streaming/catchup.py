"""Incrementally load unprocessed files from the landing folder."""

from datetime import datetime

from pyspark.sql import DataFrame

from sluiceway.plans.loader import LoadOutcome, load_deliveries
from sluiceway.sources.landing import LandingFolder, collect_deliveries
from sluiceway.streaming.runner import drain
from sluiceway.warehouse import Warehouse

FILES_PER_BATCH = 7


def load_new_files(
    landing: LandingFolder,
    warehouse: Warehouse,
    now: datetime,
    files_per_batch: int = FILES_PER_BATCH,
) -> list[LoadOutcome]:
    """Run the daily load once for each file not processed by an earlier call, in arrival order.

    The stream lists file paths rather than contents, because a CSV stream would force all files to
    share one header. A failed file is reported and still counts as processed; deliver the corrected
    file under a new path.
    """
    outcomes: list[LoadOutcome] = []

    def load_batch(batch_df: DataFrame, _batch_id: int) -> None:
        outcomes.extend(
            load_deliveries(
                collect_deliveries(batch_df), warehouse, now, skip_empty=True
            )
        )

    drain(
        landing.watch(files_per_batch),
        f"{warehouse.dataset.name}_files",
        warehouse,
        load_batch,
    )
    return outcomes
