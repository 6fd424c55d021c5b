import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from sluiceway.llm.labels import held_out, sample_training_documents
from sluiceway.llm.logistic import fit_logistic, sigmoid
from sluiceway.llm.queries import quality_scores, toxicity_scores
from sluiceway.llm.rule_ensemble import Condition, RuleEnsemble
from sluiceway.llm.toxicity import ToxicityModel
from tests.llm.corpus import (
    LABELS_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_table,
)
from tests.support.frames import count_row_occurrences, create_df, get_physical_plan


def scores(model, docs_df):
    return [
        row[0] for row in docs_df.select(model.score("text").alias("found")).collect()
    ]


@pytest.mark.parametrize(
    ("query", "label", "least_f1"),
    [(toxicity_scores, "toxic", 0.9), (quality_scores, "quality", 0.99)],
)
def test_held_out_f1_meets_threshold(spark, data_dir, query, label, least_f1):
    snapshot_dir = str(data_dir / "sf0.1")
    true_labels = {
        row["doc_id"]: row[label] for row in read_table(snapshot_dir, "labels")
    }
    rows = query(spark, snapshot_dir).collect()
    assert len(rows) == len(read_table(snapshot_dir, "documents"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    confusion = Counter(
        (true_labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[1, 0] + confusion[0, 1])
        >= least_f1
    )


def test_training_sample_is_capped_and_excludes_held_out_fold(spark):
    docs_df = documents(spark, ["text"] * 100)
    labels_df = docs_df.select("doc_id", (col("doc_id") % 2).alias("toxic"))
    sample_df = sample_training_documents(
        docs_df.union(docs_df), labels_df.union(labels_df), "toxic", max_rows=70
    )
    assert count_row_occurrences(sample_df.select(held_out())) == {(False,): 70}


def test_logistic_regression_satisfies_optimality_conditions():
    rng = np.random.default_rng(0)
    features = rng.random((12, 900)) < 0.15
    scales = rng.uniform(0.5, 2, 12)
    labels = (rng.random(900) < sigmoid(3.0 * features[0] - 2.0 * features[1])).astype(
        int
    )
    intercept, weights = fit_logistic(
        np.packbits(features, axis=1), scales, labels, l1=12, l2=1
    )
    residuals = sigmoid(intercept + (weights * scales) @ features) - labels
    gradient = scales * (features @ residuals) + weights
    assert weights[0] > 0 > weights[1]
    assert np.count_nonzero(weights) <= 5
    assert gradient[weights != 0] == pytest.approx(
        -12 * np.sign(weights[weights != 0]), abs=0.1
    )
    assert np.abs(gradient).max() < 12.1


def test_detects_inflected_toxic_stem_at_end_of_long_text(spark):
    # "blorg" is a fictional insult used only for this test.
    texts = [
        generate_text(i, 40) + (f" blorg{i % 7}" if i % 4 == 0 else "")
        for i in range(400)
    ]
    docs_df = documents(spark, texts)
    labels_df = docs_df.select("doc_id", (col("doc_id") % 4 == 0).alias("toxic"))
    unseen_texts = [
        f"{generate_text(1, 40)} " * 500 + "BLORGish",
        generate_text(901, 40),
        "",
        None,
    ]
    actual_scores = scores(
        ToxicityModel.fit(docs_df, labels_df), documents(spark, unseen_texts)
    )
    assert [score >= 0.5 for score in actual_scores] == [True, False, False, False]


def test_rules_compile_to_native_spark_expression(spark):
    few_words = Condition("words", False, 2)
    few_symbols = Condition("symbol_share", False, 0.25)
    model = RuleEnsemble(
        -1.0, {(few_words, few_symbols): 3.0, (Condition("words", True, 3),): 0.5}
    )
    docs_df = documents(spark, ["ab #", "a #", "a b c", "a b c d", None])
    assert scores(model, docs_df) == pytest.approx(
        sigmoid(np.array([2, -1, -1, -0.5, 2])).tolist()
    )
    assert "+3.00 if words <= 2 and symbol_share <= 0.25" in str(model)
    filtered_df = (
        spark.range(3)
        .selectExpr("string(id) AS text")
        .filter(model.score("text") > 0.5)
    )
    assert "Python" not in get_physical_plan(filtered_df)
    assert get_physical_plan(filtered_df).count("[#*") == 1


@pytest.mark.parametrize(("kind", "prior"), [(ToxicityModel, 0.1), (RuleEnsemble, 0.5)])
def test_scoring_handles_edge_case_rows_and_labels(
    spark, odd_docs, no_docs, kind, prior
):
    rows = [(None, 1, 1), (4, None, None), (4, 1, 1), (4, 0, 0), (99, 1, 1), (7, 5, 5)]
    labels_df = create_df(
        spark, rows + [(i, i % 2, i % 2) for i in range(1, 7)], LABELS_SCHEMA
    )
    actual_scores = scores(kind.fit(odd_docs, labels_df), odd_docs)
    assert len(actual_scores) == len(EDGE_CASE_ROWS)
    assert all(0 < score < 1 for score in actual_scores)
    assert actual_scores[0] == actual_scores[1]

    untrained_model = kind.fit(no_docs, labels_df)
    assert scores(untrained_model, odd_docs) == pytest.approx(
        [prior] * len(EDGE_CASE_ROWS)
    )
    assert scores(untrained_model, no_docs) == []
