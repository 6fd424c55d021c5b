"""Exact Jaccard comparison within candidate groups, in tiles of bounded size.

Each group is partitioned into blocks, and a tile is one block or a pair of blocks. A tile's shingle
sets are compared by matrix multiplication within a task, so pairs below the threshold are never
materialized as rows.
"""

import itertools
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    mode,
    pmod,
    sequence,
    when,
    xxhash64,
)

from sluiceway.llm.batches import iter_row_chunks
from sluiceway.llm.id_joins import id_lookup_join, shuffle_unless_small
from sluiceway.llm.shingles import shingle_set
from sluiceway.scratch import Materializer

BLOCK_TEXTS = 256
BLOCK_SHINGLES = 500_000

_FEATURES_PER_PRODUCT = 4096
_LINKS_PER_BATCH = 10_000


def with_block_counts(
    members: DataFrame, texts_per_block: int, *extra_keys: str
) -> DataFrame:
    """Add the number of ``texts`` and ``blocks`` per ``group``, subdivided by any ``extra_keys``.

    Blocks are sized to average at most ``texts_per_block`` texts and ``BLOCK_SHINGLES`` shingles,
    but there are never more blocks than texts.
    """
    n_texts = count("*")
    keys = ["group", *extra_keys]
    blocks_needed = greatest(
        n_texts / texts_per_block, F.sum("n_shingles") / BLOCK_SHINGLES
    )
    counts_df = members.groupBy(*keys).agg(
        n_texts.alias("texts"), least(ceil(blocks_needed), n_texts).alias("blocks")
    )
    return id_lookup_join(members, counts_df, keys)


def build_sampling_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block, which fully resolves single-block groups.

    Larger groups are partitioned twice with different salts, which connects a large cluster of near
    duplicates at linear cost.
    """
    salts = explode(sequence(lit(0), least(col("blocks") - 1, lit(1))))
    block = _salted_block_id("cut") + col("cut") * col("blocks")
    salted_df = members.withColumn("cut", salts)
    return salted_df.withColumns({"block": block, "first": block, "second": block})


def build_all_tiles(members: DataFrame) -> DataFrame:
    """Pair each block with itself and with every other block in its group."""
    return _pair_blocks(members.withColumn("block", _salted_block_id()), lit(0))


def build_unresolved_tiles(
    members: DataFrame, texts_per_block: int, materialize: Materializer
) -> DataFrame:
    """Build the tiles that could still merge components, given each member's component ``root``.

    A group's largest component gets its own blocks, with negative IDs. These are not paired with
    each other, because their members are already connected.

    Intermediate results are materialized because each step reads its input twice. Otherwise the
    query plan would double at each step, and every comparison task would report metrics for the
    entire plan.
    """
    members = members.select("group", "node", "n_shingles", "root")
    largest_roots = members.groupBy("group").agg(
        mode("root", deterministic=True).alias("largest")
    )
    in_largest = col("root") == col("largest")
    flagged_df = materialize(
        id_lookup_join(members, largest_roots, ["group"]).withColumn(
            "settled", in_largest
        )
    )
    sized_df = materialize(
        with_block_counts(
            materialize(_merge_overlapping_groups(flagged_df)),
            texts_per_block,
            "settled",
        )
    )

    def count_blocks_where(condition: Column) -> Column:
        return F.max(when(condition, col("blocks")).otherwise(0))

    is_resolved = col("settled")
    counts_df = sized_df.groupBy("group").agg(
        count_blocks_where(is_resolved).alias("settled_blocks"),
        count_blocks_where(~is_resolved).alias("blocks"),
    )
    assigned_df = sized_df.withColumn(
        "block",
        when(is_resolved, -1 - _salted_block_id()).otherwise(_salted_block_id()),
    )
    unresolved_df = id_lookup_join(
        assigned_df.drop("blocks"), counts_df.filter("blocks > 0"), ["group"], "inner"
    )
    paired_df = _pair_blocks(
        unresolved_df, when(is_resolved, 0).otherwise(-col("settled_blocks"))
    )
    return materialize(paired_df.select("group", "first", "second", "block", "node"))


def find_similar_pairs(
    tiles: DataFrame,
    texts: DataFrame,
    threshold: Fraction,
    width: int,
    *,
    spanning: bool,
) -> DataFrame:
    """Return ``node``, ``smaller`` and ``similarity`` for each similar pair within a tile.

    With ``spanning``, return only a spanning forest of each tile's similarity graph, which has
    fewer edges than the tile has texts.
    """

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = itertools.chain.from_iterable(iter_row_chunks(batches))
        links = (
            link
            for _, tile in itertools.groupby(rows, key=lambda row: row[:3])
            for link in _iter_tile_links(list(tile), threshold, width, spanning)
        )
        while chunk := list(itertools.islice(links, _LINKS_PER_BATCH)):
            yield pa.record_batch(
                list(zip(*chunk, strict=True)), ["node", "smaller", "similarity"]
            )

    tile_keys = ("group", "first", "second")
    return (
        shuffle_unless_small(tiles)
        .join(texts.select("node", "text"), "node")
        .select(*tile_keys, "block", "node", "text")
        .repartition(*tile_keys)
        .sortWithinPartitions(*tile_keys, "node")
        .mapInArrow(compare_tiles, "node long, smaller long, similarity double")
    )


def _merge_overlapping_groups(members: DataFrame) -> DataFrame:
    """Merge groups with the same ``largest`` component when that reduces the number of comparisons.

    A large near-duplicate cluster appears in many groups, which would mostly compare the same pairs.
    """
    n_pairs = count("*").cast("double") * count_if(~col("settled"))
    group_costs = members.groupBy("largest", "group").agg(n_pairs.alias("pairs"))
    deduped_df = members.select("largest", "node", "settled").distinct()
    merge_targets = (
        group_costs.unionByName(
            deduped_df.groupBy("largest").agg((-n_pairs).alias("pairs")), True
        )
        .groupBy("largest")
        .agg(when(F.sum("pairs") > 0, F.min("group")).alias("pool"))
    )
    return (
        id_lookup_join(members, merge_targets, ["largest"])
        .select(
            coalesce("pool", "group").alias("group"), "node", "n_shingles", "settled"
        )
        .distinct()
    )


def _salted_block_id(*salt: str) -> Column:
    return pmod(xxhash64("group", "node", *salt), col("blocks"))


def _pair_blocks(members: DataFrame, start_block: Column) -> DataFrame:
    partner_blocks = explode(sequence(start_block, col("blocks") - 1))
    tile_cols = {
        "first": least("block", "partner"),
        "second": greatest("block", "partner"),
    }
    return members.withColumn("partner", partner_blocks).withColumns(tile_cols)


def _iter_tile_links(
    tile: list[tuple], threshold: Fraction, width: int, spanning: bool
) -> Iterator[tuple[int, int, float]]:
    _, first_blocks, second_blocks, blocks, nodes, texts = zip(*tile, strict=True)
    shingle_sets = [shingle_set(text, width) for text in texts]
    sizes = np.array([len(hashes) for hashes in shingle_sets])
    intersection = _intersection_sizes(shingle_sets)
    union = sizes[:, None] + sizes - intersection
    is_similar = intersection * threshold.denominator >= union * threshold.numerator
    if first_blocks != second_blocks:
        is_similar &= np.not_equal.outer(blocks, blocks)
    for i, j in (
        _iter_spanning_edges(is_similar)
        if spanning
        else np.argwhere(np.tril(is_similar, -1))
    ):
        smaller, node = sorted((nodes[i], nodes[j]))
        yield node, smaller, intersection[i, j] / union[i, j]


def _intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Return a matrix of pairwise intersection sizes, ignoring features found in only one set."""
    features = np.concatenate(sets)
    row_indices = np.repeat(
        np.arange(len(sets)), [len(feature_set) for feature_set in sets]
    )
    order = np.argsort(features)
    _, counts = np.unique(features[order], return_counts=True)
    row_indices = row_indices[order][np.repeat(counts > 1, counts)]
    counts = counts[counts > 1]
    col_indices = np.repeat(np.arange(len(counts)), counts)

    intersection = np.zeros((len(sets), len(sets)), dtype=np.int64)
    for start in range(0, len(counts), _FEATURES_PER_PRODUCT):
        stop = min(start + _FEATURES_PER_PRODUCT, len(counts))
        chunk = slice(*np.searchsorted(col_indices, [start, stop]))
        matrix = np.zeros((len(sets), stop - start), dtype=np.float32)
        matrix[row_indices[chunk], col_indices[chunk] - start] = 1
        intersection += (matrix @ matrix.T).astype(np.int64)
    return intersection


def _iter_spanning_edges(adjacency: np.ndarray) -> Iterator[tuple[int, int]]:
    unvisited = np.ones(len(adjacency), dtype=bool)
    for start in range(len(adjacency)):
        frontier = [start] if unvisited[start] else []
        unvisited[start] = False
        while frontier:
            node = frontier.pop()
            neighbours = np.flatnonzero(adjacency[node] & unvisited)
            unvisited[neighbours] = False
            frontier.extend(neighbours)
            yield from ((node, neighbour) for neighbour in neighbours)
