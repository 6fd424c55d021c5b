"""Approximate nearest neighbour search by Euclidean distance, using a random-projection forest.

The forest is fitted on a bounded sample, and every row is assigned to one leaf per tree. Each query
selects leaves to probe from a priority queue, is joined to the candidate rows in those leaves, and
ranks them by exact distance.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from sluiceway.llm.batches import elements, to_list_array
from sluiceway.llm.projection_forest import ProjectionForest
from sluiceway.llm.sampling import sample_by_hash
from sluiceway.scratch import materialize

MAX_SAMPLE_VALUES = 2_000_000
TILE_ROWS = 2048

_NEIGHBOUR_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
# Upper bound on the relative rounding error of a distance computed from a matrix product.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class ForestIndex:
    """An index of ``rows`` with leaf assignments, the ``forest``, and its training ``sample``.

    Inputs have ``vec_id`` and ``embedding`` columns. A row is excluded as both query and candidate
    if its ID is null or its vector is null, zero, has a null or non-finite component, or does not
    have the most common dimension. Rows sharing an ID count as one item, at their minimum distance.
    """

    rows: DataFrame
    forest: ProjectionForest
    sample: np.ndarray

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        *,
        trees: int = 12,
        leaf_rows: int = 64,
        max_sample_values: int = MAX_SAMPLE_VALUES,
        seed: int = 0,
    ) -> Self:
        """Index all valid rows. Each leaf covers one to two times ``leaf_rows`` sample rows.

        The hash-based sample has at most ``max_sample_values`` vector components in total. This
        also bounds the size of the forest, which is sent to every task.
        """
        valid_vectors = _filter_valid_vectors(vectors)
        dim_counts = valid_vectors.groupBy(size("embedding").alias("length")).count()
        dim, n_rows = dim_counts.orderBy(desc("count"), "length").first() or (1, 0)
        valid_vectors = valid_vectors.filter(size("embedding") == dim)
        hash_keys = xxhash64(lit(seed), "vec_id"), xxhash64("embedding")
        sample_size = max(max_sample_values // dim, 1)
        sample_table = sample_by_hash(
            valid_vectors, n_rows, sample_size, *hash_keys
        ).toArrow()
        _, unique_indices = np.unique(
            sample_table["vec_id"].to_numpy(), return_index=True
        )
        sample = _to_matrix(sample_table["embedding"], dim)[np.sort(unique_indices)]
        forest = ProjectionForest.grow(sample, trees, leaf_rows, seed)

        @arrow_udf("array<int>")
        def assign_leaves(embeddings: pa.Array) -> pa.Array:
            return to_list_array(forest.leaves_of(_to_matrix(embeddings, dim)))

        indexed_rows = valid_vectors.withColumn("leaves", assign_leaves("embedding"))
        return cls(materialize(indexed_rows, "forest-index"), forest, sample)

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        *,
        recall: float = 0.98,
        tile_rows: int = TILE_ROWS,
    ) -> DataFrame:
        """Return the ``k`` nearest neighbours of each query.

        The columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. The score is the
        exact distance in double precision, with ties broken by the smaller ID. A query never
        matches its own ID, and gets fewer than ``k`` rows only if the index has no more. The number
        of leaves probed is calibrated to reach ``recall`` on the sample.
        """
        forest, dim = self.forest, self.sample.shape[1]
        n_probes = forest.leaves_for_recall(self.sample, k, recall)

        @arrow_udf("array<int>")
        def probe_leaves(embeddings: pa.Array) -> pa.Array:
            leaves = [
                forest.probe(query, n_probes, k + 1)
                for query in _to_matrix(embeddings, dim)
            ]
            return pa.array(leaves, pa.list_(pa.int32()))

        def rerank(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
            return _find_nearest_in_tile(query_table, candidate_table, k, dim)

        valid_queries = _filter_valid_vectors(queries).filter(size("embedding") == dim)
        probes = materialize(
            valid_queries.withColumn("leaves", probe_leaves("embedding")), "probes"
        )
        query_tiles, candidate_tiles = _build_tiles(probes, self.rows, tile_rows)
        tile_keys = ("leaf", "query_slice", "row_slice")
        cogrouped = query_tiles.groupBy(*tile_keys).cogroup(
            candidate_tiles.groupBy(*tile_keys)
        )

        rank_window = Window.partitionBy("query_id").orderBy("score", "vec_id")
        return (
            cogrouped.applyInArrow(rerank, "query_id long, vec_id long, score double")
            .groupBy("query_id", "vec_id")
            .agg(F.min("score").alias("score"))
            .select(
                "query_id",
                row_number().over(rank_window).alias("rank"),
                "vec_id",
                "score",
            )
            .filter(col("rank") <= k)
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    is_nonzero = exists("embedding", lambda value: value != 0)
    rows = vectors.select(col("vec_id").cast("long"), "embedding")
    return rows.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    return elements(embeddings).astype(np.float64).reshape(-1, dim)


def _build_tiles(
    probes: DataFrame, rows: DataFrame, tile_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Hash each leaf's queries and rows into slices, replicating each per slice of the other side.

    A skewed leaf, even one with a third of all rows, is then searched in full across many tasks.
    """

    def explode_leaves(df: DataFrame) -> DataFrame:
        return df.select(explode("leaves").alias("leaf"), "vec_id", "embedding")

    def count_slices(df: DataFrame, output_col: str) -> DataFrame:
        """Count slices per leaf. The result has at most one row per leaf, so it can be broadcast."""
        return (
            explode_leaves(df)
            .groupBy("leaf")
            .agg(ceil(count("*") / tile_rows).alias(output_col))
        )

    def assign_tiles(
        df: DataFrame, other_df: DataFrame, slice_col: str, other_slice_col: str
    ) -> DataFrame:
        slice_id = pmod(xxhash64("vec_id"), col("own_slices"))
        other_slice_ids = explode(sequence(lit(0), col("other_slices") - 1))
        return (
            explode_leaves(df)
            .join(broadcast(count_slices(df, "own_slices")), "leaf")
            .join(broadcast(count_slices(other_df, "other_slices")), "leaf")
            .select(
                "leaf",
                slice_id.alias(slice_col),
                other_slice_ids.alias(other_slice_col),
                "vec_id",
                "embedding",
            )
        )

    query_tiles = assign_tiles(probes, rows, "query_slice", "row_slice")
    return query_tiles, assign_tiles(rows, probes, "row_slice", "query_slice")


def _find_nearest_in_tile(
    query_table: pa.Table, candidate_table: pa.Table, k: int, dim: int
) -> pa.Table:
    """Shortlist with a matrix product, then recompute distances to avoid its rounding error."""
    if not query_table.num_rows or not candidate_table.num_rows:
        return _NEIGHBOUR_SCHEMA.empty_table()
    queries = _to_matrix(query_table["embedding"], dim)
    vectors = _to_matrix(candidate_table["embedding"], dim)
    ids = candidate_table["vec_id"].to_numpy()
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    approx_scores = squared_norms - 2 * (queries @ vectors.T)
    max_results = k + len(ids) - len(set(ids))
    kth = min(max_results, len(ids) - 1)
    tolerance = _ROUNDING_TOLERANCE * (
        squared_norms.max() + np.einsum("ij,ij->i", queries, queries)
    )
    pruned_mask = (
        approx_scores
        > (np.partition(approx_scores, kth, axis=1)[:, kth] + tolerance)[:, None]
    )

    results = []
    for query_id, query, is_pruned in zip(
        query_table["vec_id"].to_numpy(), queries, pruned_mask, strict=True
    ):
        shortlist = np.flatnonzero(~is_pruned & (ids != query_id))
        distances = np.sqrt(np.square(vectors[shortlist] - query).sum(axis=1))
        nearest = np.lexsort((ids[shortlist], distances))[:max_results]
        results.append(
            (
                np.full(len(nearest), query_id),
                ids[shortlist[nearest]],
                distances[nearest],
            )
        )
    return pa.table(
        [np.concatenate(chunks) for chunks in zip(*results, strict=True)],
        schema=_NEIGHBOUR_SCHEMA,
    )
