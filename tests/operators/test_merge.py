from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from sluiceway.operators.constraints import check_not_null, check_unique
from sluiceway.operators.merge import dedup_latest, upsert
from sluiceway.operators.schema import align_by_name, apply_defaults, schema_diff
from tests.support.frames import count_row_occurrences, create_df

SCHEMA = "key int, a string, b string"


def test_upsert_inserts_overwrites_with_nulls_and_deletes_nothing(spark):
    target = create_df(spark, [(1, "old", "old"), (2, "old", "old")], SCHEMA)
    source = create_df(spark, [(2, None, "new"), (3, "new", "new")], SCHEMA)
    expected = {(1, "old", "old"), (2, None, "new"), (3, "new", "new")}
    assert set(count_row_occurrences(upsert(target, source, ["key"]))) == expected


def test_upsert_updates_only_specified_columns(spark):
    target = create_df(spark, [(1, "old", None)], SCHEMA)
    source = create_df(spark, [(1, "new", "new"), (2, "new", "new")], SCHEMA)
    assert set(count_row_occurrences(upsert(target, source, ["key"], ["a"]))) == {
        (1, "new", None),
        (2, "new", "new"),
    }


def test_dedup_keeps_entire_latest_row_regardless_of_input_order(spark):
    rows = [(1, "x", "z"), (1, "y", None), (1, None, "z"), (2, "x", "p"), (2, "x", "q")]
    for input_rows in (rows, rows[::-1]):
        latest = dedup_latest(
            create_df(spark, input_rows, SCHEMA), ["key"], ["a"], "versions"
        )
        assert set(count_row_occurrences(latest)) == {
            (1, "y", None, 3),
            (2, "x", "q", 2),
        }


def test_constraint_checks_count_violations(spark):
    df = create_df(spark, [(1, None, ""), (1, None, "b"), (2, "a", "b")], SCHEMA)
    assert check_not_null(df, ["a", "b"]).first().asDict() == {"a": 2, "b": 0}
    assert check_unique(df, ["key"]).collect() == [(1, 2)]


def test_defaults_fill_omitted_columns_but_not_explicit_nulls(spark):
    df = create_df(spark, [(1, None)], "key int, a string")
    filled = apply_defaults(df, {"a": lit("default"), "b": lit("default")})
    assert filled.first() == (1, None, "default")


def test_aligns_columns_to_schema_by_name(spark):
    df = create_df(spark, [("b", "surplus", 1)], "b string, c string, key int")
    assert align_by_name(df, StructType.fromDDL(SCHEMA)).first() == (1, None, "b")


def test_schema_diff_is_case_sensitive():
    assert schema_diff(["b", "A", "a", "b"], ["a"]) == ["b", "A"]
