"""Interleave sources so that every contiguous range of the mix follows the target weights.

Each source is shuffled once per epoch and split into blocks of equal word count. The van der Corput
sequence, mapped through the cumulative weights, assigns a source to each slot of the mix, and a
source's n-th slot holds its n-th block. In any range of n slots, each source is within O(log n)
blocks of its target share, compared with O(sqrt(n)) for random sampling.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftleft,
    shiftright,
    size,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from sluiceway.llm.columns import fingerprint, hash_range_bucket, integer_divide, words
from sluiceway.operators.skew import lookup_join
from sluiceway.operators.windows import apply_over_slices, running_sum
from sluiceway.scratch import Materializer, materialize, workspace
from sluiceway.session import shuffle_partitions

_POINTS_PER_CELL = 256


@dataclass(frozen=True)
class Mix:
    """A mixing plan: the selected word ranges and their order.

    Attributes:
        docs: The input documents.
        rows: One row per document: ``row_id``, ``doc_id``, ``source`` and ``size`` in words.
        sources: ``source``, ``source_size`` and the ``target`` in words.
        pieces: Word ranges from ``first_word`` to ``end_word`` (exclusive) per ``row_id`` and
            ``epoch``, each placed at an ``offset`` in a ``slot``. Slots are numbered consecutively
            from 0, and all but the last of each source are full.
    """

    docs: DataFrame
    rows: DataFrame
    sources: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's size, its source's size and target, and its words ``taken``."""
        selected_words = self.pieces.groupBy("row_id").agg(
            _sum_selected_words().alias("taken")
        )
        rows = lookup_join(self.rows, self.sources, ["source"], null_safe=True)
        return (
            rows.join(selected_words, "row_id", "left")
            .select("doc_id", "size", "source_size", "target", "taken", "source")
            .fillna(0, "taken")
        )

    def documents(self) -> DataFrame:
        """Return whole documents in mix order, including repeats.

        A document truncated at its source's target is included if at least half of it is selected.
        """
        positions = (
            self.pieces.groupBy("row_id", "epoch", "content", "size")
            .agg(
                F.min(struct("slot", "offset")).alias("place"),
                _sum_selected_words().alias("taken"),
            )
            .filter("2 * taken >= size")
        )
        keyed_docs = self.docs.select(_content(), struct("*").alias("row"))
        positioned_docs = keyed_docs.dropDuplicates(["content"]).join(
            positions, "content"
        )
        return positioned_docs.orderBy("place").select("row.*")


def cyclic_weights(weights: Sequence[float]) -> Column:
    """Assign ``weights`` to sources round-robin, in source name order."""
    return lit(list(weights))[col("source_rank") % len(weights)]


def mix_sources(
    docs: DataFrame,
    weight: Column,
    *,
    budget: float = 1.0,
    max_epochs: int = 2,
    block_words: int = 2048,
    seed: int = 0,
) -> Mix:
    """Plan a mix of ``budget`` times the total word count of ``docs``, allocated across sources.

    ``weight`` is an expression over ``source``, ``source_size`` and ``source_rank`` (0-based, in
    code point order). Each source is capped at ``max_epochs`` times its size, and any shortfall is
    redistributed to the others by weight. Each source meets its target, rounded to a whole word.

    Null is treated as a separate source, ranked last. Sources with a null or non-positive weight
    and documents without words contribute nothing. Duplicate rows are counted separately.
    The result depends on the rows and the seed, not on how the rows are partitioned.
    """
    word_count = size(words("text")).cast("long").alias("size")
    row_id = monotonically_increasing_id().alias("row_id")
    rows = materialize(
        docs.select(row_id, "doc_id", "source", word_count, _content()), "mix-rows"
    )
    with workspace(docs.sparkSession) as store:
        weighted_sources = _rank_sources(rows, store).withColumn(
            "weight", greatest(weight, lit(0.0))
        )
        targets = _with_targets(store(weighted_sources), budget, max_epochs)
        sources = materialize(_with_block_ranges(targets, block_words), "mix-sources")

    blocks = _build_shuffled_blocks(rows, sources, max_epochs, block_words, seed)
    pieces = blocks.join(schedule_blocks(sources), ["source_rank", "block"])
    return Mix(docs, rows, sources, pieces)


def schedule_blocks(sources: DataFrame) -> DataFrame:
    """Assign each ``slot`` a ``source_rank`` and a ``block`` index within that source.

    Each source covers the integer range ``[low, high)``, with one integer per block. The first 2^k
    van der Corput points, scaled by 2^k, visit each integer once, so each source gets exactly one
    slot per block. Points beyond the last range are skipped.
    """
    total_blocks = sources.agg(F.max("high")).first()[0] or 0
    n_bits = max(total_blocks - 1, 1).bit_length()
    index, point = col("id"), col("point")
    bit_reversed = sum(
        shiftleft(_bit(index, bit), n_bits - 1 - bit) for bit in range(n_bits)
    )
    points = sources.sparkSession.range(1 << n_bits).select(bit_reversed.alias("point"))

    def count_earlier_points_below(bound: Column) -> Column:
        # For each set bit of a point, the points with the same lower bits and that bit unset
        # precede it. They are evenly spaced and can be counted directly, so ranking needs no sort.
        return sum(
            _bit(point, bit)
            * shiftright(bound - point % (1 << bit) + (2 << bit) - 1, bit + 1)
            for bit in range(n_bits)
        )

    low, high = col("low"), col("high")
    range_bins = sources.filter(low < high).withColumn(
        "cell", _explode_range_bins(low, high, _POINTS_PER_CELL)
    )
    in_range = (integer_divide(point, _POINTS_PER_CELL) == col("cell")) & point.between(
        low, high - 1
    )
    return (
        points.filter(point < total_blocks)
        .join(range_bins, in_range)
        .select(
            count_earlier_points_below(lit(total_blocks)).alias("slot"),
            "source_rank",
            (count_earlier_points_below(high) - count_earlier_points_below(low)).alias(
                "block"
            ),
        )
    )


def _content() -> Column:
    return fingerprint(to_json(struct("*"))).alias("content")


def _sum_selected_words() -> Column:
    return F.sum(col("end_word") - col("first_word"))


def _bit(number: Column, position: int) -> Column:
    return shiftright(number, position) % 2


def _explode_range_bins(start: Column, end: Column, bin_size: int) -> Column:
    """Generate one row per bin that overlaps the non-empty range ``[start, end)``."""
    return explode(
        sequence(integer_divide(start, bin_size), integer_divide(end - 1, bin_size))
    )


def _rank_sources(rows: DataFrame, store: Materializer) -> DataFrame:
    """Rank sources by name over range partitions, since there may be one source per web domain."""
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    sort_cols = ["unnamed", "source"]
    partitioned = sizes.withColumn("unnamed", isnull("source")).repartitionByRange(
        *sort_cols
    )
    sliced = store(partitioned.withColumn("slice", spark_partition_id()))
    ranked = apply_over_slices(
        sliced, [], "slice", sort_cols, {"source_rank": running_sum(lit(1))}
    )
    return ranked.withColumn("source_rank", col("source_rank") - 1)


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add ``target`` by water-filling: raise words per unit weight until no new source is capped."""
    limit = col("source_size") * max_epochs
    weight = col("weight")
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = weight * words_per_weight >= limit
        n_capped, total_words, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size"),
            F.sum(when(is_capped, limit).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", least(weight * words_per_weight, limit))
        words_per_weight = max(
            words_per_weight, (budget * total_words - capped_words) / uncapped_weight
        )
        prev_n_capped = n_capped


def _with_block_ranges(sources: DataFrame, block_words: int) -> DataFrame:
    quota = F.round("target").cast("long")
    n_blocks = integer_divide(quota + block_words - 1, block_words)
    cumulative = apply_over_slices(
        sources, [], "slice", ["source_rank"], {"high": running_sum(n_blocks)}
    )
    low = (col("high") - n_blocks).alias("low")
    return cumulative.select(
        "source",
        "source_rank",
        "source_size",
        "target",
        quota.alias("quota"),
        low,
        "high",
    )


def _build_shuffled_blocks(
    rows: DataFrame, sources: DataFrame, max_epochs: int, block_words: int, seed: int
) -> DataFrame:
    """Concatenate each source's shuffled epochs, truncate at its quota, and split into blocks."""
    epoch_start = col("epoch") * col("source_size")
    epoch_rows = (
        lookup_join(rows.filter("size > 0"), sources, ["source"], null_safe=True)
        .withColumn("epoch", explode(lit(list(range(max_epochs)))))
        .filter(epoch_start < col("quota"))
        .withColumn("draw", xxhash64(lit(seed), "epoch", "content"))
        .withColumn(
            "slice", hash_range_bucket("draw", shuffle_partitions(rows.sparkSession))
        )
    )
    aggregations = {"so_far": running_sum("size")}
    cumulative = apply_over_slices(
        epoch_rows, ["source_rank", "epoch"], "slice", ["draw", "row_id"], aggregations
    )

    start = epoch_start + col("so_far") - col("size")
    end = least(start + col("size"), "quota")
    block_start = col("block") * block_words
    pieces = cumulative.filter(start < end).withColumn(
        "block", _explode_range_bins(start, end, block_words)
    )
    return pieces.select(
        *("row_id", "doc_id", "content", "size", "source_rank", "epoch", "block"),
        (greatest(start, block_start) - block_start).alias("offset"),
        (greatest(start, block_start) - start).alias("first_word"),
        (least(end, block_start + block_words) - start).alias("end_word"),
    )
