"""Holdout split: readings excluded from training and used to evaluate model accuracy."""

from pyspark.sql import Column
from pyspark.sql.functions import second


def is_held_out() -> Column:
    """Return true for the 10% holdout set, selected by the seconds field of the timestamp."""
    return second("event_timestamp") % 10 == 0
