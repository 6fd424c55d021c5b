from collections import defaultdict

import numpy as np
import pytest

from sluiceway.llm.neighbours import ForestIndex
from sluiceway.llm.projection_forest import ProjectionForest
from sluiceway.llm.queries import nearest_neighbours
from tests.llm.corpus import read_table
from tests.support.frames import count_row_occurrences, create_df

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def compute_recall(rows, vectors):
    """Return recall@10, asserting that each query has ten sorted results with exact distances."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), dtype=np.float64)
    results_by_query, hits = defaultdict(list), 0
    for row in sorted(rows):
        results_by_query[row.query_id].append((row.score, row.vec_id))
        assert row.rank == len(results_by_query[row.query_id])
    for query_id, results in results_by_query.items():
        distances = dict(
            zip(ids, np.linalg.norm(matrix - vectors[query_id], axis=1), strict=True)
        )
        del distances[query_id]
        assert len(set(results)) == 10
        assert results == sorted(results)
        assert all(
            score == pytest.approx(distances[key], abs=1e-12) for score, key in results
        )
        nearest = sorted(distances, key=lambda key: (distances[key], key))[:10]
        hits += len({key for _, key in results} & set(nearest))
    return hits / (10 * len(results_by_query))


def test_embedding_search_has_high_recall(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.1")
    vectors = {
        row["vec_id"]: row["embedding"] for row in read_table(dataset_dir, "embeddings")
    }
    rows = nearest_neighbours(spark, dataset_dir).collect()
    assert {row.query_id for row in rows} == {key for key in vectors if key % 100 == 0}
    assert compute_recall(rows, vectors) >= 0.93


def test_search_finds_out_of_sample_and_hot_leaf_vectors(spark):
    points = np.random.default_rng(0).normal(size=(3000, 8)).astype(np.float32)
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    df = create_df(spark, vectors.items(), VECTOR_SCHEMA)
    index = ForestIndex.build(df, trees=4, leaf_rows=16, max_sample_values=8 * 600)
    rows = index.search(df.filter("vec_id % 50 = 0"), tile_rows=200).collect()
    assert compute_recall(rows, vectors) >= 0.93
    assert [row.vec_id for row in sorted(rows) if row.query_id == 150] == list(
        range(0, 30, 3)
    )


def test_clustered_vectors_need_few_leaves():
    rng = np.random.default_rng(0)
    sample = rng.normal(size=(200, 32))[rng.integers(200, size=8192)]
    sample += 0.1 * rng.normal(size=sample.shape)
    forest = ProjectionForest.grow(sample, trees=4, leaf_rows=32, seed=0)
    assert forest.leaves_for_recall(sample, 10, 0.98) <= 0.02 * forest.offsets.size


def test_search_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark,
):
    valid = [
        (0, [1, 0]),
        (0, [1, 0]),
        (2, [1, 3]),
        (1, [1, -3]),
        (3, [5, 3]),
        (3, [9, 9]),
    ]
    invalid = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("inf"), 1],
        [1, 0, 0],
    ]
    df = create_df(
        spark, [*valid, (None, [1, 1]), *enumerate(invalid, 100)], VECTOR_SCHEMA
    )
    df = df.selectExpr("*", "'extra' AS leaves", "'extra' AS score")
    neighbours = ForestIndex.build(df).search(df.filter("vec_id = 0 OR vec_id >= 100"))
    assert count_row_occurrences(neighbours) == {
        (0, 1, 1, 3.0): 1,
        (0, 2, 2, 3.0): 1,
        (0, 3, 3, 5.0): 1,
    }


def test_empty_input_returns_no_rows(spark):
    empty_df = create_df(spark, [], VECTOR_SCHEMA)
    assert ForestIndex.build(empty_df).search(empty_df).count() == 0
