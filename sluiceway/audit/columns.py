"""Profiling and type inference for new source columns, ahead of their promotion to core."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from sluiceway.dataset import LOGICAL_DATE
from sluiceway.functions.casts import cast_text
from sluiceway.functions.text import column, key_present
from sluiceway.telemetry import METRIC_TYPE

# Tried in order, so each type precedes any wider type that accepts all of its values.
CANDIDATE_TYPES = (
    IntegerType(),
    LongType(),
    METRIC_TYPE,
    DateType(),
    TimestampNTZType(),
)


def suggest_types(
    staged: DataFrame, columns: Sequence[str], min_ratio: float = 0.95
) -> DataFrame:
    """Infer the narrowest type that fits at least ``min_ratio`` of each string column's values.

    Columns without values are omitted. ``unfit_rows`` counts the rows that would become null if the
    column were promoted with that type. Each distinct value is cast only once.
    """
    value_counts = (
        staged.unpivot(
            LOGICAL_DATE, [column(name) for name in columns], "column_name", "value"
        )
        .filter(key_present("value"))
        .groupBy("column_name", "value")
        .agg(count("*").alias("copies"), F.min(LOGICAL_DATE).alias("first_filled"))
    )
    populated_count = F.sum("copies")

    def evaluate_type(data_type: DataType) -> Column:
        cast_failed = cast_text("value", data_type).isNull()
        failed_count = F.sum(when(cast_failed, col("copies")).otherwise(0))
        type_name = lit(data_type.simpleString())
        suggestion = struct(
            type_name.alias("suggested_type"), failed_count.alias("unfit_rows")
        )
        return when(
            (populated_count - failed_count) / populated_count >= min_ratio, suggestion
        )

    column_profiles = value_counts.groupBy("column_name").agg(
        F.min("first_filled").alias("first_filled"),
        populated_count.alias("filled_rows"),
        count("*").alias("distinct_values"),
        coalesce(*map(evaluate_type, (*CANDIDATE_TYPES, StringType()))).alias(
            "verdict"
        ),
    )
    return column_profiles.select("*", "verdict.*").drop("verdict")
