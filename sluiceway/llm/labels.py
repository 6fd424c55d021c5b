"""Labelled training documents and the holdout fold used for model evaluation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    crc32,
    isnotnull,
    lit,
    xxhash64,
)

from sluiceway.llm.sampling import sample_by_hash
from sluiceway.operators.sparse_joins import sparse_left_join
from sluiceway.scratch import materialize

FOLDS = 5
MAX_TRAINING_ROWS = 50_000
MAX_BROADCAST_IDS = 1_000_000


def held_out() -> Column:
    """Return a predicate that is true for a deterministic fifth of IDs and false for null IDs."""
    return (crc32(col("doc_id").cast("string")) % FOLDS).eqNullSafe(0)


def sample_training_documents(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for up to ``max_rows`` non-holdout documents.

    Documents are sampled by ID hash. Null IDs and labels other than 0 or 1 are ignored. Rows are
    deduplicated by ID, keeping the maximum label and the maximum text.
    """
    int_labels = labels.select("doc_id", col(label_col).cast("int").alias("label"))
    train_labels = int_labels.filter(
        col("doc_id").isNotNull() & col("label").isin(0, 1) & ~held_out()
    )
    approx_id_count = train_labels.agg(approx_count_distinct("doc_id")).first()[0]
    labels_by_id = train_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    sampled_labels = sample_by_hash(
        labels_by_id, approx_id_count, max_rows, xxhash64("doc_id"), col("doc_id")
    )
    labelled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    return labelled_docs.groupBy("doc_id", "label").agg(F.max("text").alias("text"))


def with_label_flag(docs: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    """Return each document's ``text`` and a ``marked`` flag that is true if it has a label of 1.

    Up to ``MAX_BROADCAST_IDS`` positive IDs are broadcast. Above that limit, the texts that may
    match go through a shuffle join.
    """
    doc_id = col("doc_id").cast(docs.schema["doc_id"].dataType)
    positive_ids = labels.filter(col(label_col).cast("int") == 1).select(
        doc_id, lit(True).alias("marked")
    )
    texts = docs.select("doc_id", "text")
    if positive_ids.count() <= MAX_BROADCAST_IDS:
        joined = texts.join(broadcast(positive_ids.distinct()), "doc_id", "left")
    else:
        joined = sparse_left_join(
            texts, materialize(positive_ids.distinct(), "marked"), "doc_id"
        )
    return joined.select("text", isnotnull("marked").alias("marked"))
