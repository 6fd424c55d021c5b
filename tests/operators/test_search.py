"""Test fuzzy matching, shortest paths and sampling against brute-force results."""

from itertools import product
from math import sqrt

from sluiceway.operators.fuzzy import match_within_one_edit
from sluiceway.operators.graph import shortest_path_lengths
from sluiceway.operators.sampling import sample_per_group
from tests.support.frames import count_row_occurrences, create_df


def edit_distance(a, b):
    if not a or not b:
        return len(a + b)
    if a[0] == b[0]:
        return edit_distance(a[1:], b[1:])
    return 1 + min(
        edit_distance(a[1:], b), edit_distance(a, b[1:]), edit_distance(a[1:], b[1:])
    )


def test_fuzzy_match_finds_every_identifier_within_one_edit(spark):
    texts = [
        "".join(letters)
        for size in range(1, 5)
        for letters in product("aA😀 ", repeat=size)
    ]
    queries, candidates = texts[::2], texts[::3]
    expected = set()
    for text in queries:
        normalized = text.strip().upper()
        distances = (
            (edit_distance(normalized, name.strip().upper()), name)
            for name in candidates
        )
        if matches := sorted(pair for pair in distances if pair[0] <= 1):
            expected.add((text, len(matches), matches[0][1], matches[0][0]))

    input_dfs = (
        create_df(spark, ((text,) for text in ids), "id string")
        for ids in (queries, candidates)
    )
    assert (
        set(count_row_occurrences(match_within_one_edit(*input_dfs, "id"))) == expected
    )


def test_finds_shortest_paths_at_any_depth(spark):
    edges = create_df(spark, [*((n, n + 1) for n in range(11)), (2, 5)], "a int, b int")
    pairs = ((a, b) for a, b in product(range(12), repeat=2) if a < b)
    expected = {(a, b, b - a - (2 if a <= 2 and b >= 5 else 0)) for a, b in pairs}
    assert (
        set(count_row_occurrences(shortest_path_lengths(edges, "a", "b"))) == expected
    )


def test_sampling_returns_entire_small_group_including_duplicates(spark):
    df = create_df(spark, [(1, None), (1, None), (1, "x")], "part int, text string")
    assert count_row_occurrences(
        sample_per_group(df, ["part"], 5)
    ) == count_row_occurrences(df)


def test_sampling_is_uniform_with_duplicate_rows(spark):
    df = spark.range(30_000).selectExpr(
        "id div 100 AS part", "if(id % 4 = 0, -1, id) AS value"
    )
    sampled = sample_per_group(df, ["part"], 10)
    assert set(count_row_occurrences(sampled, "part").values()) == {10}
    assert abs(count_row_occurrences(sampled, "value")[-1] - 750) < 3 * sqrt(750)
    assert count_row_occurrences(
        sample_per_group(df.repartition(3), ["part"], 10)
    ) == count_row_occurrences(sampled)
