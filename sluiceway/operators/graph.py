"""Reachability in a directed graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from sluiceway.scratch import materialize


def shortest_path_lengths(edges: DataFrame, source: str, target: str) -> DataFrame:
    """Return every pair of nodes connected by a path, with the minimum number of ``hops``.

    Each self-join doubles the maximum path length covered, so a chain of n edges takes log2(n)
    iterations. The search stops when every shortest path is below that limit.
    """
    paths = edges.select(source, target, lit(1).alias("hops"))
    hop_limit = max_hops = 1
    while max_hops == hop_limit:
        prefixes = paths.select(
            source, col(target).alias("via"), col("hops").alias("so_far")
        )
        extended = prefixes.join(paths.withColumnRenamed(source, "via"), "via").select(
            source, target, (col("so_far") + col("hops")).alias("hops")
        )
        shortest = (
            paths.union(extended)
            .groupBy(source, target)
            .agg(F.min("hops").alias("hops"))
        )
        paths = materialize(shortest, "paths")
        hop_limit = 2 * hop_limit
        max_hops = paths.agg(F.max("hops")).first()[0]
    return paths
