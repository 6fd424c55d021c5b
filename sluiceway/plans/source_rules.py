"""Validation of staged rows against the source's data contract."""

from collections.abc import Collection, Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, when

from sluiceway.functions.casts import cast_text, cast_timestamp
from sluiceway.functions.text import key_present
from sluiceway.operators.calendar import in_logical_dates
from sluiceway.telemetry import METRIC_TYPE
from sluiceway.warehouse import Table, TableSpec, Warehouse
from sluiceway.warehouse.layers import STAGING
from sluiceway.warehouse.schemas import BY_LOAD

# Event types allowed by the data contract.
EVENT_TYPES = (
    "AIR_TEMP",
    "REL_HUMIDITY",
    "LINE_VOLTS",
    "VIBRATION",
    "CO2_PPM",
    "PRESSURE_HPA",
)


class Rule(NamedTuple):
    """A data contract rule, violated when ``applies`` is true and ``holds`` is false or null.

    Both are predicates over any staged columns, given as Column expressions or SQL strings.
    """

    holds: Column | str
    applies: Column | str = "true"

    def broken(self) -> Column:
        """Return a predicate that is true for rows that violate the rule."""
        holds, applies = (
            expr(cond) if isinstance(cond, str) else cond for cond in self
        )
        return applies & ~holds.eqNullSafe(True)


def telemetry_rules() -> dict[str, Rule]:
    """Return the contract rules for sensor readings. Cast failures are handled by the loader."""
    metric = cast_text("metric_value", METRIC_TYPE)
    event_ts = cast_timestamp("event_timestamp")
    is_humidity = (col("event_type") == "REL_HUMIDITY") & metric.isNotNull()
    is_valid_version = col("firmware").rlike(r"\A[0-9]+\.[0-9]+\.[0-9]+\z")
    return {
        "known_type": Rule(col("event_type").isin(*EVENT_TYPES)),
        "humidity_range": Rule(metric.between(0, 100), is_humidity),
        "not_in_future": Rule(~(event_ts > col("ingestion_ts")).eqNullSafe(True)),
        "firmware_format": Rule(is_valid_version, key_present("firmware")),
    }


def find_rule_violations(rows: DataFrame, rules: Mapping[str, Rule]) -> DataFrame:
    """Return one row per violation, with ``rule_name`` and all input columns, in a single pass."""
    rule_names = array(*(when(rule.broken(), name) for name, rule in rules.items()))
    violations_df = rows.select(
        explode(rule_names.cast("array<string>")).alias("rule_name"), "*"
    )
    return violations_df.filter(col("rule_name").isNotNull())


def quarantine_rule_violations(
    dates: Collection[date], warehouse: Warehouse, rules: Mapping[str, Rule]
) -> Table:
    """Overwrite these dates' violations and return their table. Violations do not block loads."""
    violations_df = find_rule_violations(
        warehouse.staging.read().filter(in_logical_dates(dates)), rules
    )
    spec = TableSpec(
        f"{warehouse.dataset.name}_breaches", violations_df.schema, partitioning=BY_LOAD
    )
    table = warehouse.table(STAGING, spec)
    table.replace_partitions(violations_df, dates)
    return table
