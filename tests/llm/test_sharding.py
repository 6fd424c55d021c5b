import zlib
from collections import Counter, defaultdict
from datetime import date

import pytest

from sluiceway.llm.queries import kd_tree_shards
from sluiceway.llm.sharding import KdTree
from tests.llm.corpus import EDGE_CASE_ROWS, read_table
from tests.support.frames import count_row_occurrences, create_df, get_physical_plan


def sum_bytes_by_shard(rows):
    totals = Counter()
    for row in rows:
        totals[row.shard] += row.size
    return totals


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_splits_corpus_into_eight_balanced_shards(spark, medium_dir):
    sharded = kd_tree_shards(spark, medium_dir)
    assert "Python" not in get_physical_plan(sharded)
    rows = sharded.collect()
    texts = {
        doc["doc_id"]: doc["text"].encode()
        for doc in read_table(medium_dir, "documents")
    }
    expected = Counter(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    )
    assert Counter((row.doc_id, row.size, row.text_crc32) for row in rows) == expected
    totals = sum_bytes_by_shard(rows)
    assert sorted(totals) == list(range(8))
    assert max(totals.values()) - min(totals.values()) <= max(row.size for row in rows)
    assert_contiguous_slots(rows)


def test_splits_hot_source_and_keeps_small_sources_colocated(spark):
    docs = spark.range(6000).selectExpr(
        "id AS doc_id",
        "IF(id % 3 > 0, 'hot', concat('s', id % 30)) AS source",
        "10 AS size",
    )
    rows = (
        KdTree.fit(docs, ["source"], target_bytes=12_500, size="size")
        .assign(docs)
        .collect()
    )
    assert dict(sum_bytes_by_shard(rows)) == pytest.approx(
        dict.fromkeys(range(5), 12_000), rel=0.005
    )
    assert len({(row.source, row.shard) for row in rows}) <= 11 + 4
    assert_contiguous_slots(rows)


def test_splits_at_byte_weighted_median_of_widest_dimension(spark, tmp_path):
    grid = spark.range(16).selectExpr(
        "id AS doc_id", "id % 4 AS x", "id DIV 4 AS y", "IF(id % 4 = 0, 3, 1) AS size"
    )
    KdTree.fit(grid, ["x", "y"], shards=4, size="size").write(
        grid, str(tmp_path / "shards")
    )
    written = count_row_occurrences(
        spark.read.parquet(str(tmp_path / "shards")), "x", "y", "shard"
    )
    assert written == {
        (x, y, 2 * (x > 0) + (y > 1)): 1 for x in range(4) for y in range(4)
    }
    assert len(list(tmp_path.rglob("*.parquet"))) == 4


def test_assigns_every_edge_case_row_to_a_shard(odd_docs):
    sharded = KdTree.fit(odd_docs, ["source", "n_chars"], shards=2).assign(odd_docs)
    rows = sharded.drop("text").collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )
    assert {(row.point, row["a.b"]) for row in rows} == {("extra", "extra")}
    assert_contiguous_slots(rows)


def test_dimensions_support_dates_and_non_finite_values(spark):
    values = [None, float("nan"), float("-inf"), 1.0, 2.0, 3.0, 4.0, float("inf")]
    rows = [
        (doc_id, "", value, date(2025, 1, 1)) for doc_id, value in enumerate(values)
    ]
    docs = create_df(spark, rows, "doc_id long, text string, value double, day date")
    sharded = KdTree.fit(docs, ["day", "value"], shards=2).assign(docs)
    assert count_row_occurrences(sharded, "doc_id", "shard") == {
        (doc_id, doc_id // 4): 1 for doc_id in range(8)
    }


def test_empty_input_returns_no_rows(no_docs):
    assert KdTree.fit(no_docs, ["source"], shards=2).assign(no_docs).count() == 0
    assert KdTree.fit(no_docs, ["source"], target_bytes=100).shards == 1
