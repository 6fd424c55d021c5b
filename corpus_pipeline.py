"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the snapshot directory. Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from sluiceway.llm.bpe import ByteBpe
from sluiceway.llm.credentials import redact_credentials
from sluiceway.llm.jaccard_join import JaccardJoin
from sluiceway.llm.queries import MIN_QUALITY, read_documents, training_mix
from sluiceway.llm.rule_ensemble import RuleEnsemble
from sluiceway.llm.vocabulary import read_ranks
from sluiceway.scratch import materialize
from sluiceway.sources.snapshot import Snapshot


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a rule-based quality model on the snapshot's labels and drop low-scoring documents."""
    model = RuleEnsemble.fit(docs, Snapshot(spark, sf_dir).table("labels"))
    return docs.filter(model.score("text") >= MIN_QUALITY)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping each group's lowest id and all wordless documents."""
    return JaccardJoin().deduplicate(docs)


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask leaked credentials and recompute ``n_chars``, preserving all rows and nulls."""
    return redact_credentials(docs).withColumn("n_chars", length("text").cast("long"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample documents to the target weights, in mix order, dropping those without words."""
    return training_mix(docs).documents()


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, returning ``doc_id``, ``source``, ``token_ids`` and ``n_tokens``."""
    n_tokens = size("token_ids").cast("long").alias("n_tokens")
    return (
        ByteBpe(read_ranks())
        .encode(docs)
        .select("doc_id", "source", "token_ids", n_tokens)
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", mask_credentials),
    ("source_mix", mix_to_target_weights),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the snapshot's documents, materializing intermediate results as Parquet."""
    docs = read_documents(spark, sf_dir)
    *upstream_stages, (_, last_stage) = STAGES
    for name, stage in upstream_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return last_stage(spark, docs, sf_dir)
