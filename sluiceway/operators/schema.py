"""Schema operations: column alignment, default values, lineage columns and type casting."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from sluiceway.dataset import LINEAGE_COLUMNS, LOGICAL_DATE, Dataset
from sluiceway.functions.clock import timestamp_ntz_literal
from sluiceway.functions.text import all_of, any_of, column, quote_name
from sluiceway.operators.calendar import date_literal


def schema_diff(names: Iterable[str], existing: Iterable[str]) -> list[str]:
    """Return the distinct names missing from ``existing`` (case-sensitive), preserving order."""
    existing_names = set(existing)
    return [name for name in dict.fromkeys(names) if name not in existing_names]


def align_by_name(df: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the schema's columns, in schema order, filling missing columns with null."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(
            (
                quote_name(field.name)
                if field.name in existing_columns
                else f"CAST(NULL AS {field.dataType.simpleString()}) AS {quote_name(field.name)}"
            )
            for field in schema
        )
    )


def apply_defaults(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Add missing columns with their default values. Nulls in existing columns are preserved."""
    return df.withColumns(
        {name: defaults[name] for name in schema_diff(defaults, df.columns)}
    )


def add_lineage(
    df: DataFrame, logical_date: date | Column, source_file: str | Column, now: datetime
) -> DataFrame:
    """Add the lineage columns: logical date, ingestion timestamp and source file."""
    date_col = (
        date_literal(logical_date) if isinstance(logical_date, date) else logical_date
    )
    return df.withColumns(
        {
            LOGICAL_DATE: date_col,
            "ingestion_ts": timestamp_ntz_literal(now),
            "source_file": lit(source_file),
        }
    )


def select_declared_columns(staged_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Select the dataset's fields and lineage columns. Extra source columns stay in staging."""
    return staged_df.selectExpr(*map(quote_name, dataset.field_names), *LINEAGE_COLUMNS)


def malformed_flag_name(field_name: str) -> str:
    """Return the name of the column in which :func:`cast_fields` flags a field's failed casts."""
    return f"malformed_{field_name}"


def cast_fields(staged_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Cast fields to their core types, adding flags that distinguish failed casts from blanks."""
    fields = dataset.converted
    cast_required_flags = {
        malformed_flag_name(field.name): lit(False) if field.lenient else ~field.blank()
        for field in fields
    }
    typed_df = staged_df.withColumns(
        {field.name: field.typed() for field in fields} | cast_required_flags
    )
    return typed_df.withColumns(
        {
            (flag := malformed_flag_name(field.name)): column(flag)
            & column(field.name).isNull()
            for field in fields
        }
    )


def select_valid_rows(staged_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return typed rows that pass core's row-level checks, ignoring the master and quality gate."""
    flags = [malformed_flag_name(field.name) for field in dataset.converted]
    typed_df = cast_fields(staged_df.filter(~dataset.any_blank()), dataset)
    typed_df = _block_filter_pushdown(
        typed_df, [*(field.name for field in dataset.converted), *flags]
    )
    has_required = all_of(column(name).isNotNull() for name in dataset.required)
    return typed_df.filter(has_required & ~any_of(map(column, flags))).drop(*flags)


def keyed_rows(staged_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the staged rows with a complete key, casting only the key columns."""
    key_fields = [dataset.field(name) for name in dataset.key]
    non_blank_df = staged_df.filter(
        ~any_of(f.blank() for f in key_fields if f.name in dataset.critical)
    )
    casts = {f.name: f.typed() for f in key_fields if f.is_converted}
    typed_df = _block_filter_pushdown(non_blank_df.withColumns(casts), list(casts))
    return typed_df.filter(all_of(column(name).isNotNull() for name in dataset.key))


def _block_filter_pushdown(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Prevent downstream filters on these columns from re-evaluating their expressions.

    Spark pushes a filter below a projection by inlining the projected expressions, which repeats
    each regex match and cast. It cannot push a filter below the generator that produces the column.
    """
    if not columns:
        return df
    other_columns = map(quote_name, schema_diff(df.columns, columns))
    generator = f"inline(array(struct({', '.join(map(quote_name, columns))})))"
    return df.selectExpr(*other_columns, generator).selectExpr(
        *map(quote_name, df.columns)
    )
