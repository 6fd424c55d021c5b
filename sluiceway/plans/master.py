"""Master table synchronization from the upstream registry."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from sluiceway.functions.clock import timestamp_ntz_literal
from sluiceway.functions.text import key_present
from sluiceway.operators.merge import dedup_latest
from sluiceway.operators.schema import apply_defaults
from sluiceway.scratch import materialize
from sluiceway.warehouse import Table


def sync_master(extracts_df: DataFrame, master: Table, now: datetime) -> DataFrame:
    """Upsert each entity's latest change, by ``change_id``, into the master table.

    Each change is a full row image, so its nulls overwrite existing values. ``updated_at`` in the
    master is an audit timestamp: the extract's value is dropped, and upserted rows get ``now``.
    Returns the upserted keys with their ``outcome``, 'inserted' or 'updated'.
    """
    (key,) = master.spec.key
    latest_df = dedup_latest(
        extracts_df.filter(key_present(key)).drop("updated_at"), [key], ["change_id"]
    )
    existing_keys_df = master.read().select(key, lit("updated").alias("outcome"))
    classified_df = latest_df.join(existing_keys_df, key, "left").fillna(
        {"outcome": "inserted"}
    )
    changes_df = materialize(classified_df, "changes")
    master.upsert(
        apply_defaults(changes_df, {"updated_at": timestamp_ntz_literal(now)})
    )
    return changes_df.select(key, "outcome")
