"""K-d tree partitioning into shards of equal byte size that co-locate rows with similar metadata.

Each node is split along its widest dimension at the byte-weighted median. Medians for all nodes in
a level are found together by iterative histogram refinement, so no rows are sorted or shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    floor,
    greatest,
    isnan,
    least,
    lit,
    octet_length,
    pmod,
    shiftleft,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from sluiceway.functions.text import column
from sluiceway.llm.columns import (
    columns_except,
    hash_range_bucket,
    null_to_empty,
    integer_divide,
)
from sluiceway.operators.windows import apply_over_slices, running_sum
from sluiceway.scratch import materialized
from sluiceway.session import shuffle_partitions, create_small_dataframe

# The tree has about one split per shard, so this bounds the data that is collected and broadcast.
MAX_SHARDS = 1 << 20

# A coordinate packs the quantized value into its high bits and a tiebreak hash into its low bits.
_QUANTIZATION_STEPS = (1 << 30) - 2
_TIEBREAK_BITS = 32
_HISTOGRAM_BINS = 2048
# Maximum distance between a split and the median, as a fraction of one shard's bytes.
_TOLERANCE = 0.001


class NodeSplit(NamedTuple):
    """A split of the tree node identified by its first ``shard``.

    Rows at or above ``coordinate`` on ``axis`` are assigned to ``upper``.
    """

    shard: int
    upper: int
    axis: int
    coordinate: int


def stored_bytes(text: Column | str = "text") -> Column:
    """Return the UTF-8 byte length of a text, plus one byte for a separator."""
    return octet_length(null_to_empty(text)).cast("long") + 1


@dataclass(frozen=True)
class KdTree:
    """A k-d tree that partitions the metadata space into ``shards`` axis-aligned regions.

    Numbers, dates and timestamps keep their order, with null and NaN first. Other types are treated
    as categorical: equal values stay adjacent. Ties are broken by a hash of the identity columns,
    so a source with most of the bytes is spread over most of the shards. Only rows that also have
    the same identity are guaranteed to share a shard. With few or very large rows, some shards may
    be empty.
    """

    shards: int
    point: Column
    identity: Column
    levels: tuple[tuple[NodeSplit, ...], ...]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        dimensions: Sequence[Column | str],
        *,
        target_bytes: int | None = None,
        shards: int | None = None,
        size: Column | str | None = None,
        identity: Sequence[str] = ("doc_id",),
    ) -> Self:
        """Fit a tree whose leaves each hold ``target_bytes``, or the total divided by ``shards``.

        A node with an odd number of leaves is split in proportion to its children's leaf counts.
        ``size`` is a row's size in bytes, clamped to at least 1, and defaults to its text size.
        """
        if (target_bytes is None) == (shards is None):
            raise ValueError("give either target_bytes or shards")
        size = greatest(stored_bytes() if size is None else column(size), lit(1))
        row_hash = xxhash64(*map(column, identity))
        values = array(
            *(_as_number(docs, column(dimension)) for dimension in dimensions)
        )
        projected_df = docs.select(
            values.alias("values"), row_hash.alias("hash"), size.alias("bytes")
        )

        with materialized(projected_df) as df:
            ranges = (
                _finite_range(col("values")[axis]) for axis in range(len(dimensions))
            )
            total_bytes, *bounds = df.agg(
                coalesce(F.sum("bytes"), lit(0)), *ranges
            ).first()
            if shards is None:
                shards = max(1, -(-total_bytes // target_bytes))
            if not 1 <= shards <= MAX_SHARDS:
                raise ValueError(f"{shards} shards are not between 1 and {MAX_SHARDS}")
            point = _to_coordinates(col("values"), col("hash"), bounds)
            points = df.select(point.alias("point"), "bytes")
            levels = _build_tree_levels(
                points, len(dimensions), shards, _TOLERANCE * total_bytes / shards
            )
        return cls(shards, _to_coordinates(values, row_hash, bounds), row_hash, levels)

    def assign(self, docs: DataFrame) -> DataFrame:
        """Add ``shard`` and ``slot``, a contiguous 0-based index per shard in hash order."""
        points = docs.select(
            struct(*columns_except(docs, "shard", "slot")).alias("row"),
            self.point.alias("point"),
            self.identity.alias("hash"),
            hash_range_bucket(
                self.identity, shuffle_partitions(docs.sparkSession)
            ).alias("slice"),
        )
        running_count = {"count": running_sum(lit(1))}
        assigned_df = _assign_to_leaves(points, self.levels)
        numbered_df = apply_over_slices(
            assigned_df, ["shard"], "slice", ["hash", "point"], running_count
        )
        return numbered_df.select("row.*", "shard", (col("count") - 1).alias("slot"))

    def write(self, docs: DataFrame, path: str) -> None:
        """Write one Parquet file per shard to a new directory, with rows sorted by slot."""
        sharded_df = self.assign(docs).repartitionById(self.shards, col("shard"))
        sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy(
            "shard"
        ).parquet(path)


def _as_number(docs: DataFrame, dimension: Column) -> Column:
    data_type = docs.select(dimension).schema[0].dataType
    if isinstance(data_type, DateType | TimestampType | TimestampNTZType):
        return dimension.cast("timestamp").cast("double")
    is_numeric = isinstance(data_type, NumericType)
    return (dimension if is_numeric else xxhash64(dimension)).cast("double")


def _finite_range(value: Column) -> Column:
    finite = when(F.abs(value) < float("inf"), value)
    return struct(coalesce(F.min(finite), lit(0.0)), coalesce(F.max(finite), lit(0.0)))


def _to_coordinates(
    values: Column, row_hash: Column, bounds: Sequence[tuple[float, float]]
) -> Column:
    def encode_coordinate(value: Column, low: float, high: float) -> Column:
        normalized = least(
            greatest((value - low) / (high - low or 1.0), lit(0.0)), lit(1.0)
        )
        quantized = when(value.isNull() | isnan(value), 0).otherwise(
            floor(normalized * _QUANTIZATION_STEPS) + 1
        )
        return shiftleft(quantized, _TIEBREAK_BITS) + pmod(
            row_hash, 1 << _TIEBREAK_BITS
        )

    return array(
        *(
            encode_coordinate(values[axis], *min_max)
            for axis, min_max in enumerate(bounds)
        )
    )


def _assign_to_leaves(
    points: DataFrame, levels: Sequence[Sequence[NodeSplit]]
) -> DataFrame:
    assigned_df = points.withColumn("shard", lit(0))
    is_upper = col("point")[col("axis")] >= col("coordinate")
    schema = "shard int, upper int, axis int, coordinate long"
    for level in levels:
        splits_df = create_small_dataframe(
            points.sparkSession, map(NodeSplit._asdict, level), schema
        )
        assigned_df = assigned_df.join(broadcast(splits_df), "shard", "left").select(
            *points.columns,
            when(is_upper, col("upper")).otherwise(col("shard")).alias("shard"),
        )
    return assigned_df


def _build_tree_levels(
    points: DataFrame, n_axes: int, shards: int, tolerance: float
) -> tuple[tuple[NodeSplit, ...], ...]:
    """Build the tree level by level. ``leaf_counts`` tracks how many shards each node covers."""
    coordinates = [col("point")[axis] for axis in range(n_axes)]
    bbox = array(*(array(F.min(value), F.max(value)) for value in coordinates))
    levels, leaf_counts = [], {0: shards}
    for _ in range((shards - 1).bit_length()):
        assigned_df = _assign_to_leaves(points, levels)
        searches = []
        for shard, size, bounds in (
            assigned_df.groupBy("shard").agg(F.sum("bytes"), bbox).collect()
        ):
            n_leaves = leaf_counts[shard]
            if n_leaves == 1:
                continue
            widths = [
                (high >> _TIEBREAK_BITS) - (low >> _TIEBREAK_BITS)
                for low, high in bounds
            ]
            axis, n_lower = widths.index(max(widths)), n_leaves // 2
            searches.append(
                _MedianSearch(
                    shard,
                    shard + n_lower,
                    axis,
                    *bounds[axis],
                    size * n_lower / n_leaves,
                )
            )
            leaf_counts |= {shard: n_lower, shard + n_lower: n_leaves - n_lower}
        levels.append(_find_weighted_medians(assigned_df, searches, tolerance))
    return tuple(levels)


class _MedianSearch(NamedTuple):
    """Search state for a split between ``low`` and ``high``, ``wanted`` bytes past ``low``."""

    shard: int
    upper: int
    axis: int
    low: int
    high: int
    wanted: float


def _find_weighted_medians(
    assigned_df: DataFrame, searches: list[_MedianSearch], tolerance: float
) -> tuple[NodeSplit, ...]:
    """Narrow each search to the histogram bin containing its median until within tolerance."""
    schema = "shard int, upper int, axis int, low long, high long, wanted double"
    value = col("point")[col("axis")]
    low = col("low")
    high = col("high")
    bin_number = integer_divide(
        value - low, integer_divide(high - low, _HISTOGRAM_BINS) + 1
    )
    preceding_bytes = F.sum("bytes").over(
        Window.partitionBy("shard").orderBy("low")
    ) - col("bytes")
    bin_aggs = (
        F.min(value).alias("low"),
        F.max(value).alias("high"),
        F.sum("bytes").alias("bytes"),
    )
    splits = []
    while searches:
        ranges_df = create_small_dataframe(
            assigned_df.sparkSession, map(_MedianSearch._asdict, searches), schema
        )
        median_bins = (
            assigned_df.join(broadcast(ranges_df), "shard")
            .filter(value.between(low, high))
            .groupBy("shard", "upper", "axis", "wanted", bin_number)
            .agg(*bin_aggs)
            .withColumn("wanted", col("wanted") - preceding_bytes)
            .filter("wanted >= 0 AND wanted < bytes")
            .select("bytes", *_MedianSearch._fields)
        )
        searches = []
        for bin_bytes, *fields in median_bins.collect():
            search = _MedianSearch(*fields)
            if search.low < search.high and bin_bytes > 2 * tolerance:
                searches.append(search)
            else:
                nearest_edge = (
                    search.low if 2 * search.wanted <= bin_bytes else search.high + 1
                )
                splits.append(
                    NodeSplit(search.shard, search.upper, search.axis, nearest_edge)
                )
    return tuple(sorted(splits))
