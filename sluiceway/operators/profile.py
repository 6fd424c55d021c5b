"""Column-level data profiling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    length,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StringType

from sluiceway.functions.text import column, key_present


def profile_completeness(df: DataFrame) -> DataFrame:
    """Count ``total_rows``, ``null_rows``, ``empty_rows`` and ``filled_rows`` per ``column_name``.

    All columns are aggregated in one pass, and only the single result row is unpivoted.
    """
    column_stats = [
        struct(
            lit(field.name).alias("column_name"),
            count("*").alias("total_rows"),
            count_if(column(field.name).isNull()).alias("null_rows"),
            count_if(
                column(field.name) == ""
                if field.dataType == StringType()
                else lit(False)
            ).alias("empty_rows"),
        )
        for field in df.schema
    ]
    counts = df.agg(array(*column_stats).alias("figures")).select(inline("figures"))
    return counts.withColumn("filled_rows", expr("total_rows - null_rows - empty_rows"))


def profile_text_columns(
    df: DataFrame, group_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Profile string columns per group: blanks, padding, distinct count, maximum length and mode.

    Values are counted first, so map-side aggregation collapses a heavily skewed value to one row.
    """
    value_counts = (
        df.unpivot(
            list(group_by), [column(name) for name in columns], "column_name", "value"
        )
        .groupBy(*group_by, "column_name", "value")
        .agg(count("*").alias("copies"))
    )
    value = col("value")
    frequency = col("copies")
    is_present = key_present("value")

    def count_rows_where(condition):
        return F.sum(when(condition, frequency).otherwise(0))

    most_frequent = F.min(when(is_present, struct((-frequency).alias("rarity"), value)))
    return value_counts.groupBy(*group_by, "column_name").agg(
        F.sum(frequency).alias("total_rows"),
        count_rows_where(value.isNull()).alias("null_rows"),
        count_rows_where(value == "").alias("empty_rows"),
        count_rows_where(value.startswith(" ") | value.endswith(" ")).alias(
            "padded_rows"
        ),
        count_if(is_present).alias("distinct_values"),
        F.max(when(is_present, length(value))).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        (-most_frequent["rarity"]).alias("top_count"),
    )
