"""Metric type prediction for readings that were loaded without one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, broadcast, coalesce, col, floor, hour, struct

from sluiceway.functions.text import all_of, blank_to_null, normalize_id
from sluiceway.models.holdout import is_held_out
from sluiceway.operators.skew import HotKeys, lookup_join
from sluiceway.scratch import materialize
from sluiceway.sensors.trends import measured

# Feature combinations to match a reading on, from most to least specific.
_BACKOFF_CONTEXTS = (
    ("device_id", "narrow_band", "quarter_of_day"),
    ("device_id", "narrow_band"),
    ("device_id", "wide_band"),
    ("device_id",),
    ("narrow_band",),
    ("wide_band",),
)
_FEATURES = ("device_id", "wide_band", "narrow_band", "quarter_of_day")


def predict_event_types(core: DataFrame) -> DataFrame:
    """Predict the type of unlabelled readings, and of held-out ones whose ``label`` is known.

    Each reading gets the most frequent label of its most specific context seen in training. Values
    are binned on a logarithmic scale to distinguish metrics of any magnitude. The model is a table
    with one row per context, and prediction takes one lookup join per backoff level.
    """
    magnitude = asinh(col("metric_value").cast("double"))
    readings = measured(core).withColumn(
        "label", blank_to_null(normalize_id("event_type"))
    )
    features = readings.withColumns(
        {
            "wide_band": floor(magnitude * 2),
            "narrow_band": floor(magnitude * 16),
            "quarter_of_day": floor(hour("event_timestamp") / 6),
        }
    )
    is_training = col("label").isNotNull() & ~is_held_out()
    model = materialize(_most_frequent_labels(features.filter(is_training)), "labels")

    predictions = features.filter(~is_training)
    hot_devices = HotKeys.find(predictions, ["device_id"])
    label_cols = [f"guess_{level}" for level in range(len(_BACKOFF_CONTEXTS))]
    for context, label_col in zip(_BACKOFF_CONTEXTS, label_cols, strict=True):
        labels = _labels_for_context(model, context, label_col)
        if "device_id" in context:
            predictions = lookup_join(predictions, labels, context, hot=hot_devices)
        else:
            # Safe to broadcast: the range of a decimal(38,18) spans at most 1,500 bins.
            predictions = predictions.join(broadcast(labels), list(context), "left")
    fallback = _labels_for_context(model, (), "guess").scalar()
    return predictions.select(
        *readings.columns, coalesce(*label_cols, fallback).alias("predicted_type")
    )


def _most_frequent_labels(training: DataFrame) -> DataFrame:
    """Return the most frequent ``label`` per context. Features outside a context are null."""
    grouping_sets = [[*context, "label"] for context in (*_BACKOFF_CONTEXTS, ())]
    return (
        training.groupBy(*_FEATURES, "label")
        .count()
        .groupingSets(grouping_sets, *_FEATURES, "label")
        .agg(F.sum("count").alias("count"))
        .groupBy(*_FEATURES)
        .agg(F.max(struct("count", "label"))["label"].alias("label"))
    )


def _labels_for_context(
    model: DataFrame, context: tuple[str, ...], output_col: str
) -> DataFrame:
    matches_context = all_of(
        col(feature).isNotNull() == (feature in context) for feature in _FEATURES
    )
    return model.filter(matches_context).select(
        *context, col("label").alias(output_col)
    )
