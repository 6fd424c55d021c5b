"""Score texts by their likelihood ratio between trusted text and the raw corpus.

Both are modelled as multinomials over hashed unigrams and bigrams (Xie et al., "Data Selection for
Language Models via Importance Resampling", 2023). Text processing uses only Spark built-ins.
"""

import math
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    count,
    count_if,
    explode_outer,
    greatest,
    lit,
    regexp_extract_all,
    size,
    transform,
)

from sluiceway.functions.text import column
from sluiceway.llm.columns import let, parsed_literal, null_to_empty

# Punctuation runs are separate tokens and case is preserved: both help identify low-quality text.
_TOKEN_PATTERN = r"[^\s\p{Punct}]+|\p{Punct}+"


@dataclass(frozen=True)
class LikelihoodRatio:
    """Log-likelihood ratios of trusted text to raw text, one per hash bucket."""

    log_ratios: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        trusted: Column | str,
        *,
        bucket_bits: int = 15,
        smoothing: float = 10
    ) -> Self:
        """Fit the model by counting n-grams in ``docs`` and its ``trusted`` subset in one pass.

        Raw counts are scaled to the trusted total, then ``smoothing`` is added to both per bucket.
        Low-count buckets therefore score near zero, and all score zero without trusted text.
        """
        n_buckets = 1 << bucket_bits
        hashed_ngrams = ngram_buckets("text", n_buckets)
        doc_ngrams = docs.select(
            column(trusted).alias("trusted"), hashed_ngrams.alias("all")
        )
        # A plain explode would add a filter that Spark pushes down, hashing the text a second time.
        ngrams = doc_ngrams.select("trusted", explode_outer("all").alias("bucket"))
        by_bucket = ngrams.groupBy("bucket").agg(count_if("trusted"), count("*"))
        counts = [row for row in by_bucket.collect() if row.bucket is not None]

        scale = sum(row[1] for row in counts) / max(sum(row[2] for row in counts), 1)
        log_ratios = [0.0] * n_buckets
        for bucket, trusted_count, raw_count in counts:
            log_ratios[bucket] = math.log(
                (trusted_count + smoothing) / (scale * raw_count + smoothing)
            )
        return cls(tuple(log_ratios))

    def score(self, text: Column | str) -> Column:
        """Return the mean n-gram log-likelihood ratio; 0 if the text is null or has no n-grams."""
        log_ratios = parsed_literal(self.log_ratios, "array<double>")

        def mean_log_ratio(ngrams: Column) -> Column:
            total = aggregate(
                ngrams, lit(0.0), lambda acc, bucket: acc + log_ratios[bucket]
            )
            return total / greatest(size(ngrams), lit(1))

        return let(ngram_buckets(text, len(self.log_ratios)), mean_log_ratio)


def ngram_buckets(text: Column | str, n_buckets: int) -> Column:
    """Hash each unigram and bigram of a text to a bucket. ``n_buckets`` must be a power of two."""

    def to_bucket(hash_value: Column) -> Column:
        return hash_value.bitwiseAND(n_buckets - 1)

    def append_bigrams(tokens: Column) -> Column:
        next_tokens = F.slice(tokens, 2, size(tokens))
        return concat(
            tokens,
            transform(
                next_tokens, lambda token, i: to_bucket(F.hash(tokens[i], token))
            ),
        )

    tokens = regexp_extract_all(null_to_empty(text), lit(_TOKEN_PATTERN), 0)
    return let(
        transform(tokens, lambda token: to_bucket(F.hash(token))), append_bigrams
    )
