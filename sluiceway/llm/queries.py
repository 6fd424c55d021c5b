"""Queries that run the corpus operators on full snapshot tables with production settings.

Each query returns a narrow per-document report. Texts and token IDs are replaced by digests so that
runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    log,
    sha2,
    size,
    transform,
)

from sluiceway.llm.bpe import ByteBpe
from sluiceway.llm.columns import null_to_empty
from sluiceway.llm.credentials import (
    STRONG_KINDS,
    build_masking_edits,
    scan_credentials,
)
from sluiceway.llm.jaccard_join import JaccardJoin
from sluiceway.llm.labels import held_out, with_label_flag
from sluiceway.llm.likelihood_ratio import LikelihoodRatio
from sluiceway.llm.mixing import Mix, cyclic_weights, mix_sources
from sluiceway.llm.neighbours import ForestIndex
from sluiceway.llm.quality_rules import apply_quality_rules
from sluiceway.llm.rule_ensemble import RuleEnsemble
from sluiceway.llm.sharding import KdTree, stored_bytes
from sluiceway.llm.token_counts import count_tokens, recount_tokens
from sluiceway.llm.toxicity import ToxicityModel
from sluiceway.llm.vocabulary import read_ranks
from sluiceway.scratch import materialize
from sluiceway.session import estimated_bytes, max_partition_bytes
from sluiceway.sources.snapshot import Snapshot

SHARDS = 8
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MIN_QUALITY = 0.3
MIN_TOXICITY = 0.5
QUERY_ID_STRIDE = 100


def kd_tree_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to eight shards of equal byte size, split by source, language and length."""
    metadata = read_documents(spark, folder).select(
        "doc_id",
        stored_bytes().alias("size"),
        crc32(null_to_empty("text")).alias("text_crc32"),
        "source",
        "lang",
    )
    metadata = materialize(metadata, "shard-metadata")
    dimensions = ["source", "lang", log("size")]
    identity = ["doc_id", "text_crc32"]
    tree = KdTree.fit(
        metadata, dimensions, shards=SHARDS, size="size", identity=identity
    )
    size_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return tree.assign(metadata).select(
        "doc_id", "size", "text_crc32", size_metric, "shard", "slot", grown_shard
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words each document adds to the training mix, and its source's target."""
    return training_mix(
        read_documents(spark, folder).select("doc_id", "source", "text")
    ).usage()


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report quality metrics and filter results, using documents labelled good as trusted text."""
    docs = _read_texts(spark, folder)
    model = LikelihoodRatio.fit(
        with_label_flag(docs, _read_labels(spark, folder), "quality"), "marked"
    )
    return apply_quality_rules(docs, model).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "log_ratio"),
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster exact and near duplicates by five-word shingles, at a Jaccard threshold of 0.75."""
    return JaccardJoin().components(_read_texts(spark, folder))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = _read_texts(spark, folder)
    model = ToxicityModel.fit(docs, _read_labels(spark, folder))
    return _predict_labels(docs, model.score("text"), MIN_TOXICITY)


def credential_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's credential spans, with counts and a digest for ``STRONG_KINDS``."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_span(finding: Column) -> Column:
        return concat_ws(":", finding["kind"], finding["start"], finding["end"])

    def format_findings(findings: Column) -> Column:
        return array_join(transform(findings, format_span), ",")

    return scan_credentials(_read_texts(spark, folder)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in STRONG_KINDS
        ),
        sha2(format_findings(filter_by_kind(*STRONG_KINDS)), 256).alias("base_sha256"),
        format_findings(col("findings")).alias("spans"),
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's token count, with digests of its token IDs and decoded text."""
    tokenizer = ByteBpe(read_ranks())
    encoded_df = tokenizer.encode(_read_texts(spark, folder))
    n_tokens = size("token_ids").cast("long").alias("n_tokens")
    return tokenizer.decode(encoded_df.select("doc_id", n_tokens, "token_ids")).select(
        "doc_id",
        "n_tokens",
        sha2("packed", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_counts_after_masking(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's token count before and after masking credentials."""
    ranks = read_ranks()
    counted_df = count_tokens(scan_credentials(_read_texts(spark, folder)), ranks)
    baseline_df = counted_df.withColumn("before", col("n_tokens"))
    return recount_tokens(baseline_df, build_masking_edits("findings"), ranks).select(
        "doc_id",
        col("before").alias("n_tokens"),
        size("findings").cast("long").alias("n_edits"),
        col("n_tokens").alias("n_tokens_after"),
        "reencoded_chars",
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Search all vectors for the ten nearest neighbours of every hundredth vector ID."""
    vectors = Snapshot(spark, folder).table("embeddings")
    return ForestIndex.build(vectors).search(
        vectors.filter(col("vec_id") % QUERY_ID_STRIDE == 0)
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a rule ensemble trained without the held-out labels."""
    docs = _read_texts(spark, folder)
    model = RuleEnsemble.fit(docs, _read_labels(spark, folder))
    return _predict_labels(docs, model.score("text"), MIN_QUALITY)


def training_mix(docs: DataFrame) -> Mix:
    """Build a training mix with a budget of 1.5x the corpus, using each document at most twice."""
    return mix_sources(
        docs, cyclic_weights(SOURCE_WEIGHTS), budget=MIX_BUDGET, max_epochs=2
    )


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the snapshot's documents, repartitioning to use all cores if they fit in one split."""
    docs = Snapshot(spark, folder).table("documents")
    if estimated_bytes(docs) > max_partition_bytes(spark):
        return docs
    return docs.repartition(spark.sparkContext.defaultParallelism)


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_documents(spark, folder).select("doc_id", "text")


def _read_labels(spark: SparkSession, folder: str) -> DataFrame:
    return Snapshot(spark, folder).table("labels")


def _predict_labels(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored_df = docs.select(
        "doc_id", held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))
