import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import length, lit

from sluiceway.llm import tiles
from sluiceway.llm.components import connected_components, with_roots
from sluiceway.llm.jaccard_join import JaccardJoin
from sluiceway.llm.partenum import PartEnum
from sluiceway.llm.queries import near_duplicate_components
from sluiceway.llm.shingles import count_private_shingles
from sluiceway.operators import skew
from sluiceway.scratch import workspace
from tests.llm.corpus import documents, generate_text, read_table
from tests.support.frames import count_row_occurrences, create_df, get_physical_plan


def shingles(text):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_similar_pairs(texts):
    shingle_sets = {
        doc_id: doc_shingles
        for doc_id, text in texts.items()
        if (doc_shingles := shingles(text))
    }
    return {
        (left, right): overlap / union_size
        for left, right in combinations(sorted(shingle_sets), 2)
        if 4 * min(sizes := (len(shingle_sets[left]), len(shingle_sets[right])))
        >= 3 * max(sizes)
        if 4 * (overlap := len(shingle_sets[left] & shingle_sets[right]))
        >= 3 * (union_size := sum(sizes) - overlap)
    }


def brute_force_clusters(texts):
    clusters = {doc_id: {doc_id} for doc_id in texts}
    for left, right in brute_force_similar_pairs(texts):
        if clusters[left] is not clusters[right]:
            merged = clusters[left] | clusters[right]
            clusters |= dict.fromkeys(merged, merged)
    return {
        (doc_id, len(shingles(texts[doc_id])), min(cluster), len(cluster)): 1
        for doc_id, cluster in clusters.items()
    }


def make_near_duplicate_chains(seed, num_variants, num_words):
    """Generate chains of near-duplicates by replacing or inserting 1-2 words in a recent version."""
    rng = random.Random(seed)
    versions = [generate_text(seed, num_words).split()]
    for i in range(num_variants):
        variant = list(rng.choice(versions[-4:]))
        for _ in range(rng.choice([1, 1, 2])):
            position = rng.randrange(len(variant))
            variant[position : position + rng.choice([0, 1])] = [f"new{i}"]
        versions.append(variant)
    return [" ".join(version) for version in versions]


def test_corpus_components_match_brute_force(spark, medium_dir):
    texts = {doc["doc_id"]: doc["text"] for doc in read_table(medium_dir, "documents")}
    components_df = near_duplicate_components(spark, medium_dir)
    assert count_row_occurrences(components_df.drop("copy_of")) == brute_force_clusters(
        texts
    )
    min_id_by_text = {texts[doc_id]: doc_id for doc_id in sorted(texts, reverse=True)}
    assert count_row_occurrences(components_df, "doc_id", "copy_of") == {
        (doc_id, min_id_by_text[texts[doc_id]]): 1 for doc_id in texts
    }


def test_groups_exceeding_block_size_match_brute_force(spark, no_broadcast):
    texts = [
        *make_near_duplicate_chains(1, 120, 55),
        *make_near_duplicate_chains(2, 40, 130),
    ]
    texts += [
        f"{generate_text(3, 100)} {generate_text(seed, 10 + seed % 15)}"
        for seed in range(10, 60)
    ]
    random.Random(0).shuffle(texts)
    components_df = JaccardJoin(block_texts=3).components(documents(spark, texts))
    assert count_row_occurrences(components_df.drop("copy_of")) == brute_force_clusters(
        dict(enumerate(texts))
    )


def test_finds_all_pairs_at_or_above_threshold(spark):
    texts = make_near_duplicate_chains(4, 40, 60)
    for seed, size in enumerate((4, 8, 64, 68, 300), 20):
        words = generate_text(seed, size + 4).split()
        texts += [
            " ".join(words[: n + 4]) for n in (size, size * 3 // 4, size * 3 // 4 - 1)
        ]
    expected = brute_force_similar_pairs(dict(enumerate(texts)))
    assert list(expected.values()).count(0.75) >= 5
    pairs_df = JaccardJoin(block_texts=5).pairs(documents(spark, [*texts, texts[0]]))
    assert count_row_occurrences(pairs_df) == {
        (*pair, similarity): 1 for pair, similarity in expected.items()
    }


def test_skewed_group_with_identical_signatures_forms_one_component(spark, monkeypatch):
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 10)
    texts = [f"a b{' ' * num_spaces}c" for num_spaces in range(1, 601)] + ["a b d"]
    components_df = JaccardJoin().components(documents(spark, texts))
    assert count_row_occurrences(components_df, "component_id", "component_size") == {
        (0, 600): 600,
        (600, 1): 1,
    }


@pytest.mark.parametrize(
    "scheme",
    [PartEnum(Fraction(3, 4)), PartEnum(Fraction(2, 5), 4, 2), PartEnum(Fraction(1))],
)
def test_similar_sets_share_a_prefix_signature(scheme):
    rng = np.random.default_rng(0)

    def get_prefix_signatures(features):
        signatures = scheme.signatures(np.sort(features))
        return {
            value
            for _, prefix_len, values in signatures
            for value in np.sort(values)[:prefix_len]
        }

    for union_size in [*range(1, 300), 2000]:
        features = rng.integers(1 << 62, size=union_size).astype(np.uint64)
        if union_size % 5 == 0:
            features = features // 768 * 768
        diff_size = int(union_size * (1 - scheme.threshold))
        offset = rng.integers(diff_size + 1)
        assert get_prefix_signatures(features[offset:]) & get_prefix_signatures(
            features[: union_size - diff_size + offset]
        )


def test_counts_shingles_unique_to_each_text(spark):
    texts = [
        generate_text(1, 50),
        generate_text(1, 50),
        generate_text(1, 30),
        f"{generate_text(1, 20)} {generate_text(2, 20)}",
        "",
        "a",
    ]
    counts_df = count_private_shingles(
        documents(spark, texts), length("text").cast("long"), 0, 5
    )
    assert count_row_occurrences(counts_df) == {
        (len(texts[0]), 20): 1,
        (len(texts[3]), 20): 1,
        (1, 1): 1,
    }


def test_connected_components_labels_chain_with_min_node(spark):
    nodes = random.Random(0).sample(range(30), 30)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:], strict=False)] + [
        (41, 40)
    ]
    with workspace(spark) as materialize:
        actual = count_row_occurrences(
            connected_components(
                create_df(spark, edges, "node long, smaller long"), materialize
            )
        )
    assert actual == {(node, 0): 1 for node in range(1, 30)} | {(41, 40): 1}


def test_assigns_components_to_edge_case_rows(odd_docs):
    assert count_row_occurrences(
        JaccardJoin().components(odd_docs).drop("copy_of")
    ) == {
        **{(doc_id, 0, doc_id, 1): 1 for doc_id in (1, 2, 3)},
        **{
            (4, 26, 4, 3): 2,
            (None, 26, 4, 3): 1,
            (4, 26, 4, 1): 1,
            (None, 16, None, 1): 1,
        },
        **{(5, 29_996, 5, 1): 1, (6, 1, 6, 1): 1, (7, 1, 7, 1): 1},
        **{(-8, 1, -8, 2): 1, (2**62, 1, -8, 2): 1},
    }


def test_deduplicate_keeps_one_row_per_component(odd_docs):
    deduplicated_df = JaccardJoin().deduplicate(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert count_row_occurrences(deduplicated_df, "doc_id") == Counter(
        [1, 2, 3, 4, 4, None, 5, 6, 7, -8]
    )


def test_deduplicate_handles_empty_input(no_docs):
    assert JaccardJoin().deduplicate(no_docs).count() == 0


def test_highly_compressed_id_tables_are_not_broadcast(spark):
    ids_df = spark.range(300_000)
    with workspace(spark) as materialize:
        members_df = materialize(
            ids_df.selectExpr("id DIV 2 AS group", "id AS node", "9L AS n_shingles")
        )
        edges_df = materialize(ids_df.selectExpr("id + 1 AS node", "id AS smaller"))
        texts_df = materialize(
            ids_df.selectExpr("id AS node", "binary('a b c') AS text")
        )
        tiles_df = tiles.build_sampling_tiles(members_df.withColumn("blocks", lit(1)))
        for joined_df in (
            with_roots(members_df, edges_df),
            tiles.with_block_counts(members_df, tiles.BLOCK_TEXTS),
            tiles.find_similar_pairs(
                tiles_df, texts_df, Fraction(3, 4), 5, spanning=True
            ),
        ):
            assert "BroadcastExchange" not in get_physical_plan(joined_df)


def test_cross_block_tiles_add_no_joins_to_comparison_plan(spark, no_broadcast):
    rows = [(0, node, 9, 0) for node in range(3)] + [(0, 3, 9, 3)]
    members_df = create_df(
        spark, rows, "group long, node long, n_shingles long, root long"
    )
    with workspace(spark) as materialize:
        unresolved_df = tiles.build_unresolved_tiles(members_df, 3, materialize)
        assert "Join" not in get_physical_plan(unresolved_df)
        expected = {(-1, 0, node): 1 for node in range(4)} | {(0, 0, 3): 1}
        assert (
            count_row_occurrences(unresolved_df, "first", "second", "node") == expected
        )


def test_overlapping_groups_are_compared_once_and_disjoint_groups_separately(spark):
    overlapping_rows = [
        (group, node, 9, 3 * (node // 3)) for group in range(3) for node in range(4)
    ]
    disjoint_rows = [
        (node // 3, node, 9, 30 if node % 3 < 2 else node) for node in range(30, 36)
    ]
    members_df = create_df(
        spark,
        overlapping_rows + disjoint_rows,
        "group long, node long, n_shingles long, root long",
    )
    with workspace(spark) as materialize:
        cross_block_df = tiles.build_unresolved_tiles(
            members_df, 9, materialize
        ).filter("first < second")
        assert count_row_occurrences(cross_block_df, "group") == {0: 4, 10: 3, 11: 3}
