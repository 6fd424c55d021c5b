"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
grows logarithmically with component size, and no iteration increases the edge count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, coalesce, col, count, explode

from sluiceway.llm.id_joins import id_lookup_join, shuffle_unless_small
from sluiceway.scratch import Materializer


def connected_components(edges_df: DataFrame, materialize: Materializer) -> DataFrame:
    """Map every ``node`` to the minimum node in its component.

    Input and output edges both point from ``node`` to ``smaller``, so a component's minimum node
    has no row of its own. Each iteration is materialized to truncate its lineage.
    """
    edges_df = materialize(edges_df.select("node", "smaller").distinct())
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(materialize(_large_star(edges_df))))
    return edges_df


def with_roots(df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Add ``root``, the minimum node in the component containing each row's ``node``."""
    joined_df = df.join(shuffle_unless_small(components_df), "node", "left")
    return joined_df.withColumn("root", coalesce("smaller", "node")).drop("smaller")


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has no other edges."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, smaller, false) AS (node, leads_down)"
    )
    violates_star = (count("*") > 1) & bool_or("leads_down")
    return (
        endpoints_df.groupBy("node")
        .agg(violates_star.alias("tangled"))
        .filter("tangled")
        .count()
        == 0
    )


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("smaller").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours_df = _min_neighbours(edges_df).withColumnRenamed("node", "smaller")
    joined_df = id_lookup_join(edges_df, min_neighbours_df, ["smaller"])
    return joined_df.select("node", coalesce("least", "smaller").alias("smaller"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    new_edges_df = id_lookup_join(edges_df, _min_neighbours(edges_df), ["node"]).select(
        explode(array("node", "smaller")).alias("node"), col("least").alias("smaller")
    )
    return new_edges_df.filter("node != smaller").distinct()
