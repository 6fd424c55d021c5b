from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql.functions import lit

from sluiceway.llm.equivalent_sql import DOCUMENT_AND_SOURCE_SIZES
from sluiceway.llm.mixing import cyclic_weights, mix_sources, schedule_blocks
from sluiceway.llm.queries import source_mix, training_mix
from tests.llm.corpus import EDGE_CASE_ROWS, split_words
from tests.support.compare import assert_same_rows, run_sql
from tests.support.frames import count_row_occurrences, create_df


def compute_redistributed_targets(sizes):
    """Allocate 150% of the total size by weights 5, 2, 1, redistributing excess over a 2x cap."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    targets, excess = dict.fromkeys(names, 0), 1.5 * sum(sizes.values())
    while excess:
        uncapped = [name for name in names if targets[name] < 2 * sizes[name]]
        for name in uncapped:
            targets[name] += excess * weights[name] / sum(map(weights.get, uncapped))
        excess = sum(max(targets[name] - 2 * sizes[name], 0) for name in names)
        targets = {name: min(targets[name], 2 * sizes[name]) for name in names}
    return targets


def assert_on_target(usage):
    sizes, sampled_sizes = Counter(), Counter()
    for row in usage:
        sizes[row["source"]] += row["size"]
        sampled_sizes[row["source"]] += row["taken"]
        assert 0 <= row["taken"] <= 2 * row["size"]
    targets = compute_redistributed_targets(sizes)
    assert {row["source"]: row["target"] for row in usage} == pytest.approx(targets)
    assert dict(sampled_sizes) == pytest.approx(targets, abs=0.501)


def test_every_source_meets_its_target_size(spark, medium_dir):
    usage = source_mix(spark, medium_dir).toArrow()
    sizes = run_sql(DOCUMENT_AND_SOURCE_SIZES, medium_dir)
    assert_same_rows(usage.select(sizes.column_names), sizes)
    assert_on_target(usage.to_pylist())


def test_schedule_follows_van_der_corput_sequence_and_tracks_weights(spark):
    blocks = [700, 0, 1, 290, 109]
    ends = list(accumulate(blocks))
    ranges = [(rank, end - blocks[rank], end) for rank, end in enumerate(ends)]
    slots = schedule_blocks(
        create_df(spark, ranges, "source_rank long, low long, high long")
    ).collect()

    expected, scheduled = [], Counter()
    for point in (int(f"{step:011b}"[::-1], 2) for step in range(2048)):
        if point < ends[-1]:
            rank = sum(point >= end for end in ends)
            expected.append((len(expected), rank, scheduled[rank]))
            scheduled[rank] += 1
            assert abs(scheduled[rank] - len(expected) * blocks[rank] / ends[-1]) < 4
    assert sorted(map(tuple, slots)) == expected


def test_blocks_are_full_and_order_is_independent_of_partitioning(spark, no_broadcast):
    docs = spark.range(300).selectExpr(
        "id AS doc_id",
        "repeat('w ', id % 23) AS text",
        "IF(id % 3 > 0, 'hot', 'rest') AS source",
    )
    mixes = [
        mix_sources(
            docs.repartition(num_partitions), cyclic_weights([1, 1]), block_words=16
        )
        for num_partitions in (1, 5)
    ]
    single_partition_rows, multi_partition_rows = (
        count_row_occurrences(
            mix.pieces, "slot", "offset", "doc_id", "first_word", "end_word"
        )
        for mix in mixes
    )
    assert single_partition_rows == multi_partition_rows
    block_sizes = defaultdict(int)
    for slot, offset, _, first_word, end_word in sorted(single_partition_rows):
        assert offset == block_sizes[slot]
        block_sizes[slot] += end_word - first_word
    assert list(block_sizes) == list(range(len(block_sizes)))
    assert sum(size != 16 for size in block_sizes.values()) <= 2


def test_usage_accounts_for_every_edge_case_row(odd_docs):
    mix = training_mix(odd_docs)
    usage = mix.usage().collect()
    expected = Counter((row[0], len(split_words(row[1]))) for row in EDGE_CASE_ROWS)
    assert Counter((row.doc_id, row.size) for row in usage) == expected
    assert_on_target(usage)

    copies = Counter()
    for row in usage:
        copies[row.doc_id] += row.size and int(row.taken / row.size + 0.5)
    assert mix.documents().columns == odd_docs.columns
    assert count_row_occurrences(mix.documents(), "doc_id") == +copies


def test_samples_nothing_for_empty_input_or_null_weights(no_docs, odd_docs):
    assert training_mix(no_docs).usage().count() == 0
    unweighted = mix_sources(odd_docs, lit(None).cast("double"))
    assert count_row_occurrences(unweighted.usage(), "target", "taken") == {
        (0, 0): len(EDGE_CASE_ROWS)
    }
