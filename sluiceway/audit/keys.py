"""Reports on duplicate and corrected readings, and their effect on core."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    lag,
    lead,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    unix_date,
    when,
    xxhash64,
)

from sluiceway.dataset import LOGICAL_DATE
from sluiceway.operators.calendar import prune_to_matching_days
from sluiceway.operators.graph import shortest_path_lengths
from sluiceway.operators.merge import dedup_latest, time_keys_first
from sluiceway.operators.quality import drop_orphans
from sluiceway.operators.schema import keyed_rows, select_valid_rows
from sluiceway.operators.skew import lookup_join
from sluiceway.operators.sparse_joins import filter_possible_matches
from sluiceway.scratch import materialize
from sluiceway.session import fits_broadcast
from sluiceway.telemetry import KEY, SOURCE_FIELDS, TELEMETRY, VERSION_ORDER

_BEFORE_ALL_LOADS = -(2**31)


def repeated_keys(staged: DataFrame) -> DataFrame:
    """Find duplicate typed keys in each load and count their raw timestamp and metric variants.

    One variant of each indicates plain duplicates; more indicate inconsistent source data.
    The expensive distinct counts run only on rows with duplicate keys.
    """
    grain = [LOGICAL_DATE, *KEY]
    raw_values = staged.select(
        *grain,
        col("event_timestamp").alias("spelling"),
        coalesce("metric_value", lit("")).alias("metric"),
    )
    keyed = keyed_rows(raw_values, TELEMETRY)
    return (
        _filter_by_key_hashes(
            keyed, grain, _find_candidate_key_hashes(keyed, grain, count("*") > 1)
        )
        .groupBy(*grain)
        .agg(
            count("*").alias("row_count"),
            count_distinct("spelling").alias("timestamp_spellings"),
            count_distinct("metric").alias("metric_variants"),
        )
        .filter(col("row_count") > 1)
    )


def get_latest_versions(staged: DataFrame) -> DataFrame:
    """Return the latest valid version of each staged reading, with its ``source_rows`` count."""
    valid_rows = select_valid_rows(
        staged.select(*SOURCE_FIELDS, LOGICAL_DATE, "ingestion_ts"), TELEMETRY
    )
    return dedup_latest(valid_rows, KEY, VERSION_ORDER, "source_rows")


def get_pending_changes(
    staged: DataFrame, master: DataFrame, core: DataFrame
) -> DataFrame:
    """Classify registered devices' latest staged readings as core inserts, updates or unchanged."""
    projected = staged.select(*SOURCE_FIELDS, LOGICAL_DATE, "ingestion_ts")
    incoming = get_latest_versions(drop_orphans(projected, master, TELEMETRY))
    existing = prune_to_matching_days(core, staged, "event_timestamp").select(
        *KEY,
        col("metric_value").alias("old_metric"),
        col("event_date").alias("old_event_date"),
    )
    is_unchanged = expr("old_event_date = event_date AND old_metric <=> metric_value")
    change_kind = when(col("old_event_date").isNull(), "insert").when(
        is_unchanged, "unchanged"
    )
    return incoming.join(existing, list(KEY), "left").select(
        *KEY,
        change_kind.otherwise("update").alias("change_kind"),
        "old_metric",
        col("metric_value").alias("new_metric"),
        "old_event_date",
        col("event_date").alias("new_event_date"),
        LOGICAL_DATE,
    )


def build_version_history(staged: DataFrame, core: DataFrame) -> DataFrame:
    """Return the history of readings with multiple versions: the core row, then one per load."""
    version_columns = [LOGICAL_DATE, "ingestion_ts", "metric_value", "source_file"]
    existing = core.select(*KEY, LOGICAL_DATE, "metric_value")
    existing = prune_to_matching_days(existing, staged, "event_timestamp")
    key_origins = (
        keyed_rows(staged, TELEMETRY)
        .select(*KEY, unix_date(LOGICAL_DATE).alias("origin"))
        .union(existing.select(*KEY, lit(_BEFORE_ALL_LOADS)))
    )
    key_hashes = _find_candidate_key_hashes(
        key_origins, KEY, F.min("origin") < F.max("origin")
    )

    valid_rows = select_valid_rows(staged, TELEMETRY).select(*KEY, *version_columns)
    incoming = dedup_latest(
        _filter_by_key_hashes(valid_rows, KEY, key_hashes),
        [*KEY, LOGICAL_DATE],
        version_columns,
    )
    existing = _filter_by_key_hashes(existing, KEY, key_hashes)
    # Deduplication leaves at most one row per key and load, so window partitions stay small.
    window = Window.partitionBy(*KEY).orderBy(
        col("source_file").isNotNull(), LOGICAL_DATE
    )
    versions = incoming.unionByName(existing, allowMissingColumns=True).select(
        *KEY,
        row_number().over(window).alias("version_no"),
        LOGICAL_DATE,
        "source_file",
        "metric_value",
        lag("metric_value").over(window).alias("previous_metric"),
        lead(LOGICAL_DATE).over(window).isNull().alias("is_latest"),
    )
    return versions.filter((col("version_no") > 1) | ~col("is_latest"))


def find_dependent_loads(staged: DataFrame) -> DataFrame:
    """For each load, find the later loads that must be rerun after it to keep their corrections.

    A load has an edge to every later load that shares a key with it. Keys are first counted by the
    set of loads they occur in, so edges are derived once per set rather than once per key. The cost
    of the remaining steps depends only on the number of days.
    """
    keyed = keyed_rows(staged.select(*KEY, LOGICAL_DATE), TELEMETRY)
    load_sets = (
        keyed.groupBy(*time_keys_first(keyed, KEY))
        .agg(sort_array(collect_set(LOGICAL_DATE)).alias("loads"))
        .filter(size("loads") > 1)
        .groupBy("loads")
        .agg(count("*").alias("keys"))
    )
    later_loads = F.slice("loads", col("position") + 2, size("loads"))
    edges = materialize(
        load_sets.select(
            "loads", "keys", posexplode("loads").alias("position", "rerun_date")
        )
        .select("rerun_date", "keys", explode(later_loads).alias("affected_date"))
        .groupBy("rerun_date", "affected_date")
        .agg(F.sum("keys").alias("shared_keys")),
        "links",
    )
    edge_keys = ["rerun_date", "affected_date"]
    return (
        shortest_path_lengths(edges, *edge_keys)
        .join(edges, edge_keys, "left")
        .fillna({"shared_keys": 0})
    )


def _find_candidate_key_hashes(
    df: DataFrame, keys: Sequence[str], having: Column
) -> DataFrame:
    """Return the key hashes whose rows satisfy an aggregate condition.

    Duplicate keys are rare, so this prefilter finds them by shuffling only an eight-byte hash per
    key. A hash collision only adds a false positive, which the subsequent exact check removes.
    """
    flagged = df.groupBy(xxhash64(*keys).alias("key_hash")).agg(having.alias("suspect"))
    return materialize(flagged.filter("suspect").select("key_hash"), "suspect-keys")


def _filter_by_key_hashes(
    df: DataFrame, keys: Sequence[str], key_hashes: DataFrame
) -> DataFrame:
    """Keep the rows whose key hash is in ``key_hashes``.

    If there are too many hashes to broadcast, a bitmap prefilter reduces the rows to shuffle.
    """
    hashed = df.withColumn("key_hash", xxhash64(*keys))
    if not fits_broadcast(key_hashes):
        hashed = filter_possible_matches(hashed, key_hashes, "key_hash")
    return lookup_join(hashed, key_hashes, ["key_hash"], "left_semi").drop("key_hash")
