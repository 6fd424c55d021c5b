"""Clustering of devices by their data quality issues."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from sluiceway.dataset import LOGICAL_DATE
from sluiceway.functions.casts import cast_date
from sluiceway.functions.text import is_blank
from sluiceway.scratch import materialize
from sluiceway.session import run_concurrently

FEATURES = ("critical_share", "blank_metric_share", "late_share")


def fault_shares(staged: DataFrame, master: DataFrame) -> DataFrame:
    """Return the fraction of rows with each fault, per registered device that has staged rows."""

    def share(condition: Column) -> Column:
        return count_if(condition) / count("*")

    shares = staged.groupBy("device_id").agg(
        share(is_blank("event_timestamp") | is_blank("event_date")).alias(
            "critical_share"
        ),
        share(is_blank("metric_value")).alias("blank_metric_share"),
        share(cast_date("event_date") < col(LOGICAL_DATE)).alias("late_share"),
    )
    return shares.join(master, "device_id", "left_semi")


def cluster_devices(
    shares: DataFrame, n_clusters: int = 4, n_init: int = 3
) -> DataFrame:
    """Add ``cluster_id`` by running k-means on the unscaled fault shares.

    K-means can converge to a poor local optimum, so it is fitted with ``n_init`` different seeds
    and the model with the lowest training cost is used.
    """
    shares = materialize(shares, "fault-shares")
    if shares.isEmpty():
        return shares.withColumn("cluster_id", lit(0))
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        shares
    )
    estimators = (
        KMeans(k=n_clusters, seed=seed, predictionCol="cluster_id")
        for seed in range(n_init)
    )
    models = run_concurrently(
        shares.sparkSession, *(partial(kmeans.fit, vectors) for kmeans in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(vectors).drop("features")
