from collections import Counter

import corpus_pipeline
from sluiceway.scratch import materialize
from sluiceway.sources.snapshot import Snapshot
from tests.llm.corpus import LABELS_SCHEMA, read_table, split_words
from tests.llm.test_credentials import find_strong_spans
from tests.llm.test_jaccard_join import brute_force_clusters
from tests.support.frames import create_df


def run_pipeline_stages(spark, docs, dataset_dir):
    columns, results = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, dataset_dir), name)
        results.append(docs.collect())
    return results


def assert_encoded(encoded, mixed, tiktoken_ids):
    expected = Counter((row.doc_id, *tiktoken_ids(row.text)) for row in mixed)
    assert Counter((row.doc_id, *row.token_ids) for row in encoded) == expected


def test_each_stage_processes_previous_stage_output(spark, medium_dir, tiktoken_ids):
    docs = Snapshot(spark, medium_dir).table("documents")
    filtered, deduped, masked, mixed, encoded = run_pipeline_stages(
        spark, docs, medium_dir
    )

    texts = {row.doc_id: row.text for row in filtered}
    labels = read_table(medium_dir, "labels")
    assert sum(
        (row["doc_id"] in texts) == row["quality"] for row in labels
    ) > 0.98 * len(labels)

    canonical_ids = sorted(
        {component for _, _, component, _ in brute_force_clusters(texts)}
    )
    assert (
        sorted(row.doc_id for row in deduped)
        == canonical_ids
        == sorted(row.doc_id for row in masked)
    )
    assert len(canonical_ids) < len(filtered)

    assert any(find_strong_spans(row.text) for row in deduped)
    assert not any(find_strong_spans(row.text) for row in masked)
    assert all(row.n_chars == len(row.text) for row in masked)
    assert all(
        row.text == texts[row.doc_id] or find_strong_spans(texts[row.doc_id])
        for row in masked
    )

    input_words, output_words = (
        sum(len(split_words(row.text)) for row in rows) for rows in (masked, mixed)
    )
    assert abs(output_words / input_words - 1.5) < 0.02
    assert set(mixed) < set(masked)
    assert set(Counter(mixed).values()) == {1, 2}
    assert_encoded(encoded, mixed, tiktoken_ids)


def test_every_stage_handles_edge_case_rows(spark, odd_docs, tmp_path, tiktoken_ids):
    labels = create_df(spark, [(None, None, None)], LABELS_SCHEMA)
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    *upstream_outputs, mixed, encoded = run_pipeline_stages(
        spark, odd_docs, str(tmp_path)
    )
    assert list(map(len, upstream_outputs)) == [13, 10, 10]
    assert {row.doc_id for row in mixed} == {None, 4, 5, 6, 7, -8}
    assert_encoded(encoded, mixed, tiktoken_ids)


def test_empty_input_returns_no_rows(spark, no_docs, tmp_path):
    no_docs.write.parquet(str(tmp_path / "documents.parquet"))
    create_df(spark, [], LABELS_SCHEMA).write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
