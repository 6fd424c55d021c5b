"""Toxicity classifier: logistic regression on character n-grams with naive Bayes feature scaling.

Follows Wang and Manning, "Baselines and Bigrams" (2012). Each feature is scaled by its
toxic-to-clean log-count ratio, so the most discriminative n-grams are regularised least. Unlike
word features, character n-grams match inflected and concatenated forms in any language.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, log

from sluiceway.llm.batches import iter_row_chunks
from sluiceway.llm.labels import MAX_TRAINING_ROWS, sample_training_documents
from sluiceway.llm.logistic import fit_logistic, sigmoid
from sluiceway.scratch import workspace

SHORTEST_NGRAM, LONGEST_NGRAM = 4, 8

_BUCKET_BITS = 22
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_TOXIC_CLASS_PRIOR = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """Models a text's log-odds as ``intercept`` plus the ``weights`` of the ``buckets`` present."""

    intercept: float
    buckets: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "toxic",
        *,
        max_rows: int = MAX_TRAINING_ROWS,
        max_features: int = 4096,
        l1: float = 0.5,
        l2: float = 4.0,
    ) -> Self:
        """Fit on up to ``max_rows`` full texts from :func:`sample_training_documents`.

        Spark counts the n-grams and selects the ``max_features`` most discriminative ones. Only one
        bit per row and feature is collected to the driver for the regression. If either class is
        missing, all texts get the same score; with no labels at all, that score is 0.1.
        """
        with workspace(docs.sparkSession) as store:
            sample = store(sample_training_documents(docs, labels, label, max_rows))
            counts = store(_count_documents_per_bucket(sample))
            buckets, ratios = _log_count_ratios(counts, max_features)
            bits = _presence_bits(col("text"), buckets).alias("bits")
            examples = (
                sample.select("doc_id", "label", bits).toArrow().sort_by("doc_id")
            )

        presence = _transpose_packed_bits(examples["bits"], len(buckets))
        intercept, weights = fit_logistic(
            presence,
            ratios,
            examples["label"].to_numpy(),
            l1=l1,
            l2=l2,
            prior=_TOXIC_CLASS_PRIOR,
        )
        is_nonzero = weights != 0
        return cls(intercept, buckets[is_nonzero], (weights * ratios)[is_nonzero])

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic.

        Null and empty texts are scored from the intercept alone.
        """
        intercept = self.intercept
        buckets = self.buckets
        weights = self.weights

        @arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vectorizer = _PresenceVectorizer(buckets)
            for texts in batches:
                weight_sums = [
                    weights[vectorizer.features_of(text.as_py())].sum()
                    for text in texts
                ]
                yield pa.array(sigmoid(intercept + np.array(weight_sums)))

        return toxicity(text)


def ngram_buckets(text: str | None) -> np.ndarray:
    """Return the hash bucket of each code point n-gram, after normalising case and whitespace."""
    padded = f" {text.lower()} " if text else ""
    code_points = np.maximum(
        np.frombuffer(padded.encode("utf-32-le"), np.uint32), ord(" ")
    )
    hashes = code_points * _HASH_MULTIPLIER
    ngram_hashes = []
    for length in range(2, LONGEST_NGRAM + 1):
        hashes = (hashes[:-1] ^ code_points[length - 1 :]) * _HASH_MULTIPLIER
        if length >= SHORTEST_NGRAM:
            ngram_hashes.append(hashes)
    return np.concatenate(ngram_hashes) >> (32 - _BUCKET_BITS)


class _PresenceVectorizer:
    """Encodes a text as a boolean vector marking which of the selected buckets it contains."""

    def __init__(self, buckets: np.ndarray) -> None:
        self._count = len(buckets)
        self._feature = np.full(
            1 << _BUCKET_BITS, self._count, np.min_scalar_type(self._count)
        )
        self._feature[buckets] = np.arange(self._count)

    def features_of(self, text: str | None) -> np.ndarray:
        present = np.zeros(self._count + 1, dtype=bool)
        present[self._feature.take(ngram_buckets(text))] = True
        return present[:-1]


def _count_documents_per_bucket(sample: DataFrame) -> DataFrame:
    """Return each bucket's document frequency in the ``clean`` and ``toxic`` classes."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << _BUCKET_BITS), dtype=np.int32)
        for chunk in iter_row_chunks(batches):
            for text, label in chunk:
                # NumPy increments a repeated index only once, so a document counts once per bucket.
                counts[label][ngram_buckets(text)] += 1
        seen = np.flatnonzero(counts.any(axis=0))
        yield pa.record_batch(
            {"bucket": seen, "clean": counts[0, seen], "toxic": counts[1, seen]}
        )

    return (
        sample.select("text", "label")
        .mapInArrow(count_partition, "bucket long, clean int, toxic int")
        .groupBy("bucket")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    )


def _log_count_ratios(
    counts: DataFrame, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select the top buckets by chi-square and return them with their log-count ratios.

    Smoothing splits each bucket's two pseudo-counts in proportion to the class totals. Add-one
    smoothing would make every rare n-gram look like evidence for the minority class.
    """
    total_clean, total_toxic = counts.agg(F.sum("clean"), F.sum("toxic")).first()
    if not total_clean or not total_toxic:
        return np.empty(0, dtype=np.int64), np.empty(0)
    toxic_share = total_toxic / (total_clean + total_toxic)
    clean, toxic = col("clean"), col("toxic")
    ratio = log((toxic / toxic_share + 2) / (clean / (1 - toxic_share) + 2))
    chi_square = (toxic - toxic_share * (clean + toxic)) ** 2 / (clean + toxic)
    top_buckets = (
        counts.filter(ratio != 0)
        .orderBy(chi_square.desc(), "bucket")
        .limit(max_features)
    )
    features = top_buckets.select("bucket", ratio.alias("ratio")).toArrow()
    return features["bucket"].to_numpy(), features["ratio"].to_numpy()


def _presence_bits(text: Column, buckets: np.ndarray) -> Column:
    @arrow_udf("binary")
    def presence_bits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vectorizer = _PresenceVectorizer(buckets)
        for texts in batches:
            packed = [
                np.packbits(vectorizer.features_of(text.as_py())).tobytes()
                for text in texts
            ]
            yield pa.array(packed, pa.binary())

    return presence_bits(text)


def _transpose_packed_bits(bits: pa.ChunkedArray, n_features: int) -> np.ndarray:
    """Transpose packed bits from per-example to per-feature without unpacking the full matrix."""
    flat = np.frombuffer(b"".join(bits.to_pylist()), np.uint8)
    by_example = flat.reshape(len(bits), (n_features + 7) // 8)
    return np.array(
        [np.packbits(by_example[:, n // 8] & (128 >> n % 8)) for n in range(n_features)]
    )
