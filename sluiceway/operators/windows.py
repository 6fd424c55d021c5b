"""Skew-tolerant window functions for groups of any size.

``Window.partitionBy`` sorts a whole group in one task. This module range-partitions each hot group
into slices by its sort order. A function is evaluated within each slice, then over one summary row
per slice, and the two results are combined. Other groups form a single slice, and without hot
groups the query plan is that of a regular window.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    desc,
    greatest,
    lag,
    lead,
    least,
    max_by,
    min_by,
    struct,
    when,
)
from pyspark.sql.types import TimestampNTZType

from sluiceway.functions.clock import epoch_micros
from sluiceway.functions.text import column
from sluiceway.operators.skew import HotKeys

_SLICE = "_slice"
_POSITION = "_slice_position"


@dataclass(frozen=True)
class WindowFunction:
    """A window function that can be computed by combining per-slice partial results.

    Attributes:
        value: The input column.
        over: Applies the function to a column in a window whose frame ends at the given offset.
        summarise: Aggregates a slice to one input value, given the value and ordering columns.
        combine: Merges the result within a slice with the result over the slice summaries.
        reverse: Whether to evaluate the group in descending order.
    """

    value: Column
    over: Callable[[Column, WindowSpec, int], Column]
    summarise: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]
    reverse: bool = False


def lag_row(*columns: str) -> WindowFunction:
    """Return these columns of the previous row as a struct, or null for a group's first row."""
    return WindowFunction(struct(*columns), _lag_over, max_by, coalesce)


def lead_row(*columns: str) -> WindowFunction:
    """Return these columns of the next row as a struct, or null for a group's last row."""
    return WindowFunction(struct(*columns), _lead_over, min_by, coalesce)


def group_sum(value: Column | str) -> WindowFunction:
    """Return the sum over the whole group."""

    def over(col: Column, window: WindowSpec, _frame_end: int) -> Column:
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return F.sum(col).over(unbounded_window)

    def combine(slice_total: Column, group_total: Column) -> Column:
        return coalesce(group_total, slice_total)

    return WindowFunction(column(value), over, lambda col, _: F.sum(col), combine)


def running_sum(value: Column | str, *, reverse: bool = False) -> WindowFunction:
    """Return the sum from the group's first row (last if ``reverse``) through the current row."""
    return running(value, F.sum, lambda a, b: coalesce(a + b, a, b), reverse)


def running_min(value: Column | str, *, reverse: bool = False) -> WindowFunction:
    """Return the min from the group's first row (last if ``reverse``) through the current row."""
    return running(value, F.min, least, reverse)


def running_max(value: Column | str, *, reverse: bool = False) -> WindowFunction:
    """Return the max from the group's first row (last if ``reverse``) through the current row."""
    return running(value, F.max, greatest, reverse)


def running(
    value: Column | str,
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
    reverse: bool = False,
) -> WindowFunction:
    """Build a running aggregate. ``aggregate`` must be applicable to its own partial results."""

    def over(col: Column, window: WindowSpec, frame_end: int) -> Column:
        return aggregate(col).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    return WindowFunction(
        column(value), over, lambda col, _: aggregate(col), combine, reverse
    )


@dataclass(frozen=True)
class SlicedWindow:
    """A window that splits hot groups into slices. Keys and ordering columns must be non-null.

    Attributes:
        cuts: The slice boundaries for hot groups, as values of the first ordering column.
    """

    hot: HotKeys
    order: tuple[str, ...]
    cuts: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        *order_by: str,
        hot: HotKeys | None = None,
    ) -> Self:
        """Set slice boundaries at quantiles of the hot rows, so that dense ranges are split too.

        The first ordering column must be numeric or a timestamp; any others are tiebreakers.
        """
        hot = hot or HotKeys.find(df, keys)
        if not hot.hashes:
            return cls(hot, order_by, ())
        positions_df = df.filter(hot.matches()).select(
            _numeric_position(df, order_by[0]).alias(_POSITION)
        )
        probabilities = [step / hot.fanout for step in range(1, hot.fanout)]
        boundaries = positions_df.approxQuantile(
            _POSITION, probabilities, 0.25 / hot.fanout
        )
        return cls(hot, order_by, tuple(sorted(set(filter(math.isfinite, boundaries)))))

    def with_columns(self, df: DataFrame, **functions: WindowFunction) -> DataFrame:
        """Add one column per window function.

        The result may also include a helper column with the slice number. Keeping it lets
        subsequent calls on the result avoid another shuffle.
        """
        if not self.cuts:
            return df.withColumns(_window_columns(functions, self.hot.keys, self.order))
        if _SLICE not in df.columns:
            position = when(self.hot.matches(), _numeric_position(df, self.order[0]))
            bucketizer = Bucketizer(
                splits=[-math.inf, *self.cuts, math.inf],
                inputCol=_POSITION,
                outputCol=_SLICE,
            )
            positions_df = df.withColumn(_POSITION, position.otherwise(0.0))
            df = bucketizer.transform(positions_df).drop(_POSITION)
        return apply_over_slices(
            df, self.hot.keys, _SLICE, self.order, functions, self.hot.matches()
        )


def apply_over_slices(
    df: DataFrame,
    keys: Sequence[str],
    slice_column: str,
    order_by: Sequence[str],
    functions: dict[str, WindowFunction],
    is_sliced: Column | None = None,
) -> DataFrame:
    """Apply window functions to groups whose rows already have an ascending slice number.

    ``is_sliced`` restricts the summaries to the groups that can have more than one slice.
    """
    partition_by = [*keys, slice_column]
    sort_key = struct(*order_by) if len(order_by) > 1 else F.col(order_by[0])
    summaries_df = (
        (df if is_sliced is None else df.filter(is_sliced))
        .groupBy(*partition_by)
        .agg(
            *(
                f.summarise(f.value, sort_key).alias(name)
                for name, f in functions.items()
            )
        )
    )
    cross_slice_df = summaries_df.select(
        *partition_by,
        *(
            f.over(
                F.col(name), _window_spec(keys, [slice_column], f.reverse), -1
            ).alias(f"_from_{name}")
            for name, f in functions.items()
        ),
    )
    within_slice = _window_columns(functions, partition_by, order_by)
    combined = {
        name: f.combine(within_slice[name], F.col(f"_from_{name}"))
        for name, f in functions.items()
    }
    return (
        df.join(cross_slice_df, partition_by, "left")
        .withColumns(combined)
        .drop(*(f"_from_{name}" for name in functions))
    )


def _lag_over(value: Column, window: WindowSpec, _frame_end: int) -> Column:
    return lag(value).over(window)


def _lead_over(value: Column, window: WindowSpec, _frame_end: int) -> Column:
    return lead(value).over(window)


def _window_columns(
    functions: dict[str, WindowFunction],
    partition_by: Sequence[str],
    order_by: Sequence[str],
) -> dict[str, Column]:
    return {
        name: f.over(
            f.value, _window_spec(partition_by, order_by, f.reverse), Window.currentRow
        )
        for name, f in functions.items()
    }


def _window_spec(
    partition_by: Sequence[str], order_by: Sequence[str], reverse: bool
) -> WindowSpec:
    return Window.partitionBy(*partition_by).orderBy(
        *map(desc if reverse else asc, order_by)
    )


def _numeric_position(df: DataFrame, name: str) -> Column:
    is_timestamp = isinstance(df.schema[name].dataType, TimestampNTZType)
    return (epoch_micros(name) if is_timestamp else column(name)).cast("double")
