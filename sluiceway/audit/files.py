"""Pre-load checks on delivered files, run against the delivery archive."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_remove,
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    explode,
    get,
    lit,
    lower,
    posexplode,
    row_number,
    size,
    struct,
    when,
)

from sluiceway.dataset import LINEAGE_COLUMNS, LOGICAL_DATE
from sluiceway.functions.clock import after_midnight
from sluiceway.functions.csv_text import split_header, split_record
from sluiceway.operators.calendar import (
    in_logical_dates,
    build_load_calendar,
    collect_logical_dates,
)
from sluiceway.operators.skew import lookup_join
from sluiceway.session import create_small_dataframe
from sluiceway.sources.archive import current_files
from sluiceway.sources.csv_files import header_problem
from sluiceway.telemetry import RUN_START, SOURCE_FIELDS


def audit_headers(
    files: DataFrame, records: DataFrame, staged_columns: list[str]
) -> DataFrame:
    """Classify the header columns of every file with data rows, and list the missing fields."""
    headers = files.select("file_id", split_header("header_line").alias("names"))
    name = col("column_name")
    lower_name = lower("column_name")
    occurrence = row_number().over(
        Window.partitionBy("file_id", lower_name).orderBy("field_number")
    )
    finding = (
        when(name == "", "unnamed")
        .when(lower_name.isin(*LINEAGE_COLUMNS), "reserved")
        .when(occurrence > 1, "repeated")
        .when(name.isin(staged_columns), "known")
        .otherwise("new")
    )
    present = (
        headers.select("file_id", posexplode("names").alias("position", "column_name"))
        .select("file_id", (col("position") + 1).alias("field_number"), "column_name")
        .withColumn("finding", finding)
    )
    missing = headers.select(
        "file_id",
        explode(array_except(lit(list(SOURCE_FIELDS)), "names")).alias("column_name"),
        lit("missing").alias("finding"),
    )
    findings = present.unionByName(missing, allowMissingColumns=True)
    return findings.join(_count_data_rows(records), "file_id")


def audit_records(files: DataFrame, records: DataFrame) -> DataFrame:
    """Count the records in each file that the loader silently pads, truncates or skips."""
    header_sizes = files.select(
        "file_id",
        LOGICAL_DATE,
        size(split_header("header_line")).alias("header_fields"),
    )
    text = col("record_text")
    expected_count = col("header_fields")
    is_data = text != ""
    field_count = size("fields")
    mapped_fields = F.slice("fields", 1, expected_count)
    empty_field_count = size(mapped_fields) - size(array_remove(mapped_fields, ""))
    counts = (
        lookup_join(records.select("file_id", text), header_sizes, ["file_id"], "inner")
        .withColumn("fields", split_record(text))
        .groupBy("file_id")
        .agg(
            count_if(~is_data).alias("empty_lines"),
            count_if(is_data).alias("data_rows"),
            count_if(is_data & (field_count < expected_count)).alias("short_rows"),
            count_if(is_data & (field_count > expected_count)).alias("long_rows"),
            count_if(text.contains("\n")).alias("multiline_rows"),
            F.sum(when(is_data, empty_field_count)).alias("empty_fields"),
        )
    )
    return header_sizes.join(counts, "file_id", "left").fillna(0)


def audit_file_arrivals(
    files: DataFrame, records: DataFrame, staged: DataFrame
) -> DataFrame:
    """Report whether each day's file arrived by the run start, with file and staging row counts."""
    is_late = col("arrived_at") > after_midnight(LOGICAL_DATE, RUN_START)
    latest_file = F.max(struct("arrived_at", "file_id", "file_path"))
    arrivals = files.groupBy(LOGICAL_DATE).agg(
        count("*").alias("deliveries"),
        latest_file["file_id"].alias("file_id"),
        latest_file["file_path"].alias("current_file"),
        when(bool_and(is_late), "late")
        .when(bool_or(is_late), "replaced")
        .otherwise("on_time")
        .alias("finding"),
    )
    delivered = arrivals.join(_count_data_rows(records), "file_id", "left").fillna(
        {"data_rows": 0}
    )
    staged_counts = staged.groupBy(LOGICAL_DATE).agg(count("*").alias("staged_rows"))
    return (
        build_load_calendar(files)
        .join(
            delivered.withColumnRenamed("data_rows", "file_rows"), LOGICAL_DATE, "left"
        )
        .join(staged_counts, LOGICAL_DATE, "left")
        .fillna({"deliveries": 0, "staged_rows": 0, "finding": "missing"})
        .select(
            LOGICAL_DATE,
            "deliveries",
            "current_file",
            "file_rows",
            "staged_rows",
            "finding",
        )
    )


def diff_redeliveries(
    staged: DataFrame, files: DataFrame, records: DataFrame
) -> DataFrame:
    """Return rows whose occurrence counts differ between a staged date and its current file."""
    headers = current_files(files).select(
        "file_id", LOGICAL_DATE, split_header("header_line")
    )
    staged_days = set(collect_logical_dates(staged))
    valid_files = [
        {
            "file_id": file_id,
            LOGICAL_DATE: day,
            "positions": [
                names.index(f) if f in names else None for f in SOURCE_FIELDS
            ],
        }
        for file_id, day, names in headers.join(
            _count_data_rows(records), "file_id", "semi"
        ).collect()
        if day in staged_days and not header_problem(names, staged.columns)
    ]
    layouts = create_small_dataframe(
        staged.sparkSession,
        valid_files,
        "file_id bigint, logical_date date, positions array<int>",
    )
    data_records = records.filter(
        col("file_id").isin([file["file_id"] for file in valid_files])
        & (col("record_text") != "")
    )
    positions = col("positions")
    fields = (
        get("fields", positions[i]).alias(name) for i, name in enumerate(SOURCE_FIELDS)
    )
    file_rows = (
        lookup_join(
            data_records.select("file_id", "record_text"), layouts, ["file_id"], "inner"
        )
        .withColumn("fields", split_record("record_text"))
        .select(LOGICAL_DATE, *fields, lit(True).alias("in_file"))
    )
    staged_rows = staged.filter(
        in_logical_dates(file[LOGICAL_DATE] for file in valid_files)
    ).select(LOGICAL_DATE, *SOURCE_FIELDS, lit(False).alias("in_file"))
    return (
        staged_rows.union(file_rows)
        .groupBy(LOGICAL_DATE, *SOURCE_FIELDS)
        .agg(
            count_if(~col("in_file")).alias("staged_count"),
            count_if("in_file").alias("file_count"),
        )
        .filter(col("staged_count") != col("file_count"))
    )


def _count_data_rows(records: DataFrame) -> DataFrame:
    data_records = records.filter(col("record_text") != "")
    return data_records.groupBy("file_id").agg(count("*").alias("data_rows"))
