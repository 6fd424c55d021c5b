"""Run metrics parsed from the structured log lines of the load steps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, regexp_extract, struct, when

from sluiceway.dataset import LOGICAL_DATE
from sluiceway.functions.casts import DATE_PATTERN, cast_date
from sluiceway.operators.skew import lookup_join

_NUMBER, _TEXT = r"\d{1,18}", r"[^\n]+"

# Maps each event to the pattern of the key=value pairs after its logical date.
LINE_PATTERNS = {
    "staging_load_complete": f"rows={_NUMBER} file={_TEXT}",
    "dq_metrics": f"total_rows={_NUMBER} null_rows={_NUMBER} null_ratio={_TEXT}",
    "dq_rejections": f"rejected_rows={_NUMBER}",
    "core_upsert_complete": f"before_count={_NUMBER} after_count={_NUMBER}",
}

# Maps each metric column to the event and key it is parsed from.
METRICS = {
    "staged_rows": ("staging_load_complete", "rows"),
    "total_rows": ("dq_metrics", "total_rows"),
    "null_rows": ("dq_metrics", "null_rows"),
    "rejected_rows": ("dq_rejections", "rejected_rows"),
    "before_count": ("core_upsert_complete", "before_count"),
    "after_count": ("core_upsert_complete", "after_count"),
}


def parse_run_metrics(logs: DataFrame, runs: DataFrame) -> DataFrame:
    """Return one row of metrics per feed and logical date, using each event's latest log line.

    Lines must match a pattern in full, so truncated lines and stack traces that quote a metric line
    are ignored. They are filtered out before the join that looks up each line's feed.
    """
    pattern = "|".join(
        f"{event} logical_date={DATE_PATTERN} {pairs}"
        for event, pairs in LINE_PATTERNS.items()
    )
    lines = (
        logs.filter(col("message").rlike(rf"\A(?:{pattern})\z"))
        .select("attempt_id", "logged_at", "message")
        .withColumn(
            LOGICAL_DATE, cast_date(_extract_value(LOGICAL_DATE, col("message")))
        )
        .filter(col(LOGICAL_DATE).isNotNull())
    )
    log_entry = struct("logged_at", "attempt_id", "message")
    latest_messages = {
        event: F.max(when(col("message").startswith(f"{event} "), log_entry))["message"]
        for event in LINE_PATTERNS
    }
    return (
        lookup_join(
            lines, runs.select("attempt_id", "feed_name"), ["attempt_id"], "inner"
        )
        .groupBy("feed_name", LOGICAL_DATE)
        .agg(
            *(
                _extract_value(key, latest_messages[event]).cast("long").alias(metric)
                for metric, (event, key) in METRICS.items()
            )
        )
    )


def _extract_value(key: str, message: Column) -> Column:
    return regexp_extract(message, rf" {key}=([\d-]+)", 1)
