"""Freshness and completeness checks for a published table, relative to core."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    struct,
    when,
)

from sluiceway.functions.clock import MICROSECOND, SECOND, elapsed, round_down
from sluiceway.operators.calendar import date_literal

_GROUP_KEYS = ("event_date", "device_id", "event_type")


def reading_counts(core: DataFrame) -> DataFrame:
    """Return the ``readings`` count and latest ``updated_at`` per day, device and metric."""
    return core.groupBy(*_GROUP_KEYS).agg(
        count("*").alias("readings"), F.max("updated_at").alias("updated_at")
    )


def check_mart_freshness(
    mart: DataFrame, core: DataFrame, expected_date: date
) -> DataFrame:
    """Measure how far a :func:`reading_counts` mart lags behind core, per day and metric.

    A core group is missing if the mart lacks it, and stale if the mart's aggregates differ. Every
    metric has a row for ``expected_date``, so one that stopped arriving shows as 'no_data'. The
    other findings are 'unpublished', 'behind' and 'current'.
    """
    published = mart.selectExpr(
        *_GROUP_KEYS, "readings AS mart_readings", "updated_at AS published_at"
    )
    in_core = col("readings").isNotNull()
    in_mart = col("mart_readings").isNotNull()
    is_stale = expr("readings != mart_readings OR updated_at != published_at")
    lag = round_down(elapsed(F.max("published_at"), F.max("updated_at")), SECOND)
    comparison = (
        reading_counts(core)
        .join(published, list(_GROUP_KEYS), "full")
        .groupBy("event_date", "event_type")
        .agg(
            struct(
                F.sum("readings").alias("core_readings"),
                F.sum("mart_readings").alias("mart_readings"),
                count_if(in_core & ~in_mart).alias("missing_groups"),
                count_if(is_stale).alias("stale_groups"),
                call_function("div", lag, lit(SECOND // MICROSECOND)).alias(
                    "lag_seconds"
                ),
            ).alias("figures")
        )
        .filter("figures.core_readings > 0")
    )
    same_day_stats = F.max(when(col("day") == col("event_date"), col("figures")))
    return (
        comparison.withColumn(
            "day", explode(array("event_date", date_literal(expected_date)))
        )
        .groupBy("day", "event_type")
        .agg(same_day_stats.alias("figures"))
        .select(col("day").alias("event_date"), "event_type", "figures.*")
        .fillna(0, ["core_readings", "mart_readings", "missing_groups", "stale_groups"])
        .withColumn("finding", _freshness_status())
    )


def _freshness_status() -> Column:
    return (
        when(col("core_readings") == 0, "no_data")
        .when(col("mart_readings") == 0, "unpublished")
        .when(col("missing_groups") + col("stale_groups") > 0, "behind")
        .otherwise("current")
    )
