import math
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql.functions import col, lit

from sluiceway.llm import labels
from sluiceway.llm.equivalent_sql import TEXT_MEASURES
from sluiceway.llm.likelihood_ratio import LikelihoodRatio
from sluiceway.llm.quality_rules import apply_quality_rules
from sluiceway.llm.queries import quality_verdicts
from tests.llm.corpus import documents, read_table
from tests.support.compare import assert_same_rows, run_sql
from tests.support.frames import (
    count_row_occurrences,
    configured,
    create_df,
    get_physical_plan,
)

NEUTRAL_MODEL = LikelihoodRatio((0.0,))


def test_keeps_high_quality_and_rejects_low_quality_documents(spark, medium_dir):
    # Simulate a corpus that spans multiple input splits and so needs no repartitioning.
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "512k"}):
        result_df = quality_verdicts(spark, medium_dir)
    assert not any(
        node in get_physical_plan(result_df) for node in ("Python", "Exchange")
    )
    actual = result_df.toArrow()
    expected_metrics = run_sql(TEXT_MEASURES, medium_dir)
    assert_same_rows(actual.select(expected_metrics.column_names), expected_metrics)

    quality = {
        row["doc_id"]: row["quality"] for row in read_table(medium_dir, "labels")
    }
    passing = [row for row in actual.to_pylist() if not row["base_failed"]]
    confusion_matrix = Counter(
        (quality.get(row["doc_id"]), row["kept"]) for row in passing
    )
    assert confusion_matrix[1, False] == 0
    assert confusion_matrix[0, False] > 10 * confusion_matrix[0, True]
    assert confusion_matrix[None, True] > 8 * confusion_matrix[None, False] > 0


def test_metrics_and_thresholds_match_hand_computed_values(spark):
    def make_distinct_words(count):
        return " ".join(f"w{number}" for number in range(count))

    cases = {
        "a b\n \n \na b\na b\r\n<é>": (7, 9, 2, 1, 0, True),
        "a a a a a a": (6, 6, 0, 0, 6, True),
        make_distinct_words(9): (9, 18, 0, 0, 0, True),
        make_distinct_words(10): (10, 20, 0, 0, 0, False),
        f"a b c d e {make_distinct_words(40)} a b c d e": (50, 120, 0, 0, 10, False),
        f"a b c d e {make_distinct_words(39)} a b c d e": (49, 117, 0, 0, 10, True),
    }
    result_df = apply_quality_rules(documents(spark, cases), NEUTRAL_MODEL).drop(
        "doc_id", "log_ratio"
    )
    assert count_row_occurrences(result_df) == {
        (text, *expected, not expected[-1]): 1 for text, expected in cases.items()
    }


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(spark):
    trusted = ["the cat sat", "the dog sat"] * 20
    raw = [*trusted, *["buy now buy"] * 30]

    def extract_ngrams(*texts):
        return [
            gram for text in texts for gram in [*text.split(), *pairwise(text.split())]
        ]

    trusted_counts = Counter(extract_ngrams(*trusted))
    raw_counts = Counter(extract_ngrams(*raw))

    def expected_score(text):
        scale = trusted_counts.total() / raw_counts.total()
        ratios = [
            math.log((trusted_counts[gram] + 10) / (scale * raw_counts[gram] + 10))
            for gram in extract_ngrams(text)
        ]
        return sum(ratios) / max(len(ratios), 1)

    model = LikelihoodRatio.fit(documents(spark, raw), col("doc_id") < len(trusted))
    texts = ["the cat sat", "buy now", "the unseen", ""]
    scored = documents(spark, texts).select("text", model.score("text").alias("score"))
    assert dict(scored.collect()) == pytest.approx(
        {text: expected_score(text) for text in texts}
    )


@pytest.mark.parametrize("limit", [0, 99], ids=["shuffled", "broadcast"])
def test_flags_positive_labels_without_duplicating_documents(spark, monkeypatch, limit):
    monkeypatch.setattr(labels, "MAX_BROADCAST_IDS", limit)
    labels_df = create_df(
        spark, [(0, 1), (0, 1), (1, 0), (2, None), (None, 1)], "doc_id int, quality int"
    )
    flagged = labels.with_label_flag(documents(spark, "abcd"), labels_df, "quality")
    assert count_row_occurrences(flagged) == {
        ("a", True): 1,
        ("b", False): 1,
        ("c", False): 1,
        ("d", False): 1,
    }


def test_edge_case_rows_get_metrics_and_model_without_trusted_docs_rejects_none(
    odd_docs, tmp_path
):
    result_df = apply_quality_rules(odd_docs, LikelihoodRatio.fit(odd_docs, lit(False)))
    expected_metrics = run_sql(
        TEXT_MEASURES, tmp_path, documents=odd_docs["doc_id", "text"].toArrow()
    )
    assert_same_rows(
        result_df.select(expected_metrics.column_names).toArrow(), expected_metrics
    )
    outcome_counts = count_row_occurrences(
        result_df, "base_failed", "kept", "log_ratio", "score"
    )
    assert outcome_counts == {
        (True, False, 0, "extra"): 7,
        (False, True, 0, "extra"): 6,
    }


def test_empty_input_returns_no_rows(no_docs):
    assert (
        apply_quality_rules(no_docs, LikelihoodRatio.fit(no_docs, lit(True))).count()
        == 0
    )
