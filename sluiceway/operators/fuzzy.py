"""Fuzzy matching of identifiers within edit distance 1, without pairwise comparison."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    overlay,
    sequence,
    struct,
    when,
)

from sluiceway.functions.text import normalize_id
from sluiceway.operators.skew import lookup_join
from sluiceway.scratch import materialize

# A signature is a (text, kind) pair. A positive kind is the position of a substituted character.
_WHOLE, _SHORTENED = 0, -1


def match_within_one_edit(
    queries: DataFrame, known: DataFrame, id_column: str
) -> DataFrame:
    """Match each distinct ID in ``queries`` to the known IDs within one edit after normalization.

    Returns ``candidates`` (the match count), ``suggested_id`` (the closest match, with ties broken
    by lowest ID) and its ``distance`` of 0 or 1. IDs without a match are omitted.

    Two strings are one edit apart if and only if deleting a character from one gives the other, or
    deleting the same position from both makes them equal. Each side emits these deletions as
    signatures, and the known side is aggregated per signature before the join, so a cluster of
    similar IDs yields one row rather than one per pair.
    """
    queries, known = (
        df.select(id_column, normalize_id(id_column).alias("plain"))
        for df in (queries, known)
    )
    index = (
        _deletion_signatures(_filter_by_length(known, queries), [_WHOLE], _SHORTENED)
        .groupBy("kind", "text")
        .agg(count("*").alias("matches"), F.min(id_column).alias("least_id"))
    )
    probes = _deletion_signatures(
        _filter_by_length(queries, known), [_WHOLE, _SHORTENED], _WHOLE
    )
    matched = lookup_join(probes, index, ["kind", "text"], "inner")

    is_exact = (col("kind") == _WHOLE) & (col("text") == col("plain"))
    # An exact match is also counted as a substitution at each of its positions.
    overcount = when(is_exact, col("matches") * F.length("plain")).otherwise(0)
    best_match = F.min(struct((~is_exact).cast("int").alias("distance"), "least_id"))
    return matched.groupBy(id_column).agg(
        F.sum(col("matches") - overcount).alias("candidates"),
        best_match["least_id"].alias("suggested_id"),
        best_match["distance"].alias("distance"),
    )


def _filter_by_length(df: DataFrame, other: DataFrame) -> DataFrame:
    """Drop strings that are too long or too short to be within one edit of any in ``other``."""
    length = F.length("plain")
    candidate_lengths = other.select(
        explode(sequence(length - 1, length + 1)).alias("length")
    )
    lengths = materialize(candidate_lengths.distinct(), "lengths")
    return lookup_join(
        df.withColumn("length", length), lengths, ["length"], "left_semi"
    )


def _deletion_signatures(
    df: DataFrame, original_kinds: list[int], deletion_kind: int
) -> DataFrame:
    normalized, pos = col("plain"), col("at")
    # Deleting any character in a run of repeats gives the same string, so count only the first.
    starts_run = (pos == 1) | (_char_at(pos) != _char_at(pos - 1))
    kinds = (
        when(pos == 0, array(*map(lit, original_kinds)))
        .when(starts_run, array(pos, lit(deletion_kind)))
        .otherwise(array(pos))
    )
    return (
        df.withColumn("at", explode(sequence(lit(0), "length")))
        .withColumn(
            "text",
            when(pos == 0, normalized).otherwise(overlay(normalized, lit(""), pos, 1)),
        )
        .withColumn("kind", explode(kinds))
        .drop("at", "length")
    )


def _char_at(position: Column) -> Column:
    return col("plain").substr(position, lit(1))
