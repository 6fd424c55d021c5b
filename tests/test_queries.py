"""Check each query against its reference SQL on a typical snapshot and an edge-case snapshot."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from sluiceway.cli import get_snapshot_queries
from sluiceway.plans.runs import LOAD_ID
from tests.support.frames import configured

QUERIES = get_snapshot_queries()

# These queries have no exact expected result; the tests under ``reports`` check their guarantees.
QUERIES_WITHOUT_SQL = {
    "approx_active_devices",
    "approx_heavy_devices",
    "approx_metric_quantiles",
    "approx_upsert_impact",
    "curated_star_schema",
    "device_quality_clusters",
    "event_type_recovery",
    "load_finish_forecast",
    "metric_imputation",
    "reject_review_sample",
    "staged_anomaly_scores",
}
QUERIES_WITH_SQL = [name for name in QUERIES if name not in QUERIES_WITHOUT_SQL]

# The edge-case snapshot disables auto-broadcast joins to simulate large tables on a cluster.
SPARK_CONF_BY_DATASET = {
    "small_dir": {},
    "odd_dir": {"spark.sql.autoBroadcastJoinThreshold": -1},
}


def get_reference_sql(query_name):
    module_name = QUERIES[query_name].__module__.replace(".queries", ".equivalent_sql")
    return find_spec(module_name) and getattr(
        import_module(module_name), query_name.upper(), None
    )


@pytest.fixture(scope="module", params=SPARK_CONF_BY_DATASET)
def snapshot(spark, request):
    """Yield a snapshot directory and futures for the selected queries, which run concurrently."""
    snapshot_dir = request.getfixturevalue(request.param)
    test_items = (
        item
        for item in request.session.items
        if item.originalname == "test_matches_sql"
    )
    selected_queries = dict.fromkeys(
        item.callspec.params["name"] for item in test_items
    )

    def run_query(name):
        result_df = QUERIES[name](spark, snapshot_dir)
        return result_df.drop(LOAD_ID).toArrow(), result_df

    with configured(spark, SPARK_CONF_BY_DATASET[request.param]), ThreadPoolExecutor(
        4
    ) as pool:
        yield snapshot_dir, {
            name: pool.submit(run_query, name) for name in selected_queries
        }
        pool.shutdown(cancel_futures=True)


def test_every_query_with_exact_result_has_reference_sql():
    assert {
        name for name in QUERIES if not get_reference_sql(name)
    } == QUERIES_WITHOUT_SQL
