"""Test that a hot key with half the rows is spread across tasks and results match plain Spark."""

from fractions import Fraction
from math import ceil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lag,
    lead,
    lit,
    nullif,
    rank,
    spark_partition_id,
    struct,
    when,
)

from sluiceway.operators import windows
from sluiceway.operators.quantiles import MEDIAN, group_quantiles
from sluiceway.operators.ranking import rank_descending
from sluiceway.operators.skew import HotKeys, lookup_join
from sluiceway.scratch import materialize
from tests.support.frames import (
    count_row_occurrences,
    max_partition_fraction,
    configured,
    create_df,
    get_physical_plan,
)


@pytest.fixture
def facts(spark):
    return spark.range(6000).selectExpr(
        "id",
        "if(id % 2 = 0, 'hot', string(id % 301)) AS key",
        "id * 7919 % 1013 AS value",
    )


def test_detects_only_skewed_key_as_hot(facts):
    hot_keys = HotKeys.find(facts, ["key"])
    assert set(count_row_occurrences(facts.filter(hot_keys.matches()), "key")) == {
        "hot"
    }


def test_empty_input_has_no_hot_keys(facts):
    assert HotKeys.find(facts.filter("id < 0"), ["key"]).hashes == ()


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, facts, how):
    lookup = create_df(
        spark, [("hot", 1), ("7", 2), ("unused", 3)], "key string, found int"
    )
    joined = lookup_join(facts, lookup, ["key"], how)
    assert count_row_occurrences(joined) == count_row_occurrences(
        facts.join(lookup, "key", how), *joined.columns
    )


@pytest.mark.usefixtures("no_broadcast")
def test_null_safe_join_salts_and_matches_hot_null_key(spark, facts):
    facts = facts.withColumn("key", nullif("key", lit("hot")))
    lookup = create_df(spark, [(None, 1)], "key string, found int")
    joined = lookup_join(facts, lookup, ["key"], null_safe=True)
    assert count_row_occurrences(joined, "found") == {1: 3000, None: 3000}
    assert max_partition_fraction(joined) < 0.3


@pytest.mark.usefixtures("no_broadcast")
def test_salting_distributes_duplicate_rows_from_single_partition(spark):
    duplicates = spark.range(6000, numPartitions=1).selectExpr("id div 6000 AS key")
    assert (
        max_partition_fraction(
            lookup_join(duplicates, spark.range(5).toDF("key"), ["key"])
        )
        < 0.4
    )


@pytest.mark.usefixtures("no_broadcast")
def test_partition_assignment_is_independent_of_input_order(spark, facts):
    lookup = create_df(spark, [("hot", 1)], "key string, found int")

    def get_partition_assignments(sort_column):
        sorted_df = materialize(
            facts.coalesce(1).sortWithinPartitions(sort_column), "reordered"
        )
        return count_row_occurrences(
            lookup_join(sorted_df, lookup, ["key"]).select("id", spark_partition_id())
        )

    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert get_partition_assignments("id") == get_partition_assignments("value")


def test_small_lookup_join_avoids_shuffle(spark, facts):
    joined = lookup_join(
        facts, create_df(spark, [("hot", 1)], "key string, found int"), ["key"]
    )
    assert "hashpartitioning" not in get_physical_plan(joined)


def test_lookup_join_rejects_full_outer_join(facts):
    with pytest.raises(ValueError, match="full"):
        lookup_join(facts, facts, ["key"], "full")


def test_sliced_windows_match_native_windows(facts):
    sliced = windows.SlicedWindow.fit(facts, ["key"], "id").with_columns(
        facts,
        before=windows.lag_row("value"),
        after=windows.lead_row("value"),
        total=windows.group_sum("value"),
        so_far=windows.running_sum("value"),
        highest=windows.running_max(when(col("id") > 3000, col("value"))),
        lowest_ahead=windows.running_min("value", reverse=True),
    )
    key_window = Window.partitionBy("key")
    ordered_window = key_window.orderBy("id")
    expected = facts.select(
        "id",
        lag(struct("value")).over(ordered_window).alias("before"),
        lead(struct("value")).over(ordered_window).alias("after"),
        F.sum("value").over(key_window).alias("total"),
        F.sum("value").over(ordered_window).alias("so_far"),
        F.max(when(col("id") > 3000, col("value")))
        .over(ordered_window)
        .alias("highest"),
        F.min("value").over(key_window.orderBy(desc("id"))).alias("lowest_ahead"),
    )
    assert count_row_occurrences(sliced, *expected.columns) == count_row_occurrences(
        expected
    )
    assert max_partition_fraction(sliced) < 0.3 < max_partition_fraction(expected)


def test_quantiles_are_exact(facts):
    quantiles = {"median": MEDIAN, "p95": Fraction(95, 100)}
    values_by_key = {}
    for key, value in sorted(facts.select("key", "value").collect()):
        values_by_key.setdefault(key, []).append(value)
    expected = {
        (
            key,
            len(ranked),
            *(ranked[ceil(q * len(ranked)) - 1] for q in quantiles.values()),
        )
        for key, ranked in values_by_key.items()
    }
    assert (
        set(count_row_occurrences(group_quantiles(facts, ["key"], "value", quantiles)))
        == expected
    )


def test_ties_share_a_rank(facts):
    counts = facts.selectExpr("id", "if(key = 'hot', 0, value * 1000) AS count")
    expected = counts.withColumn("rank", rank().over(Window.orderBy(desc("count"))))
    assert count_row_occurrences(
        rank_descending(counts, "count", "rank")
    ) == count_row_occurrences(expected)
