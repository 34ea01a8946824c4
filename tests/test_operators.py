"""Operators on small hand-made rows, including the awkward ones."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from starmart.functions import lenient_int, parse_timestamp, split_list
from starmart.operators.columns import project, rename_columns
from starmart.operators.contracts import (
    COPIES,
    collapse_and_check_key,
    conform,
    drop_dangling,
    foreign_key_violations,
    primary_key_violations,
)
from starmart.operators.keys import add_surrogate_key
from starmart.operators.rules import apply_rules, not_containing_any, not_null
from starmart.operators.versions import latest_versions
from starmart.schemas import BUSINESS


def test_lenient_int(spark):
    rows = [("3.7",), (" 2",), ("-1",), ("many",), ("99999999999",), (".5",), (".",), (None,),
            ("",), ("-2147483648.9",), ("2147483647",), ("2147483648",), ("\t5\n",)]
    df = spark.createDataFrame(rows, "v string")
    got = [r[0] for r in df.select(lenient_int("v")).collect()]
    assert got == [3, 2, -1, None, None, 0, None, None, None, -2147483648, 2147483647, None, 5]


def test_parse_timestamp_is_strict(spark):
    rows = [("2020-02-29 23:59:59",), ("2020-02-30 00:00:00",), ("2020-1-5 1:2:3",),
            ("2020-01-05",), ("great food and wine",), ("2021-03-14 02:30:00",), (None,)]
    df = spark.createDataFrame(rows, "v string")
    got = [r[0] for r in df.select(parse_timestamp("v").cast("string")).collect()]
    assert got == ["2020-02-29 23:59:59", None, None, None, None, "2021-03-14 02:30:00", None]


def test_split_list_trims_and_drops_empty_items(spark):
    df = spark.createDataFrame([("a, b,,c ,",), (None,)], "v string")
    got = [r[0] for r in df.select(split_list("v")).collect()]
    assert got == [["a", "b", "c"], []]


def test_rules_keep_plus_reject_is_input_and_name_first_failure(spark):
    rows = [("x", "a b"), (None, "ab"), ("y", None), ("z", "ok")]
    df = spark.createDataFrame(rows, "k string, v string")
    kept, rejected = apply_rules(df, [not_null("k"), not_containing_any("v", [" "], "v has space")])
    assert [r.k for r in kept.collect()] == ["z"]
    reasons = {(r.k, r.failed_rule) for r in rejected.collect()}
    assert reasons == {("x", "v has space"), (None, "k null"), ("y", "v has space")}


def test_surrogate_keys_do_not_depend_on_partitioning(spark):
    rows = [(f"b{i % 13}", None if i % 5 == 0 else f"t{i % 3}") for i in range(200)]
    one = spark.createDataFrame(rows, "business_id string, date string").coalesce(1)
    seven = one.repartition(7)
    a = sorted(tuple(r) for r in add_surrogate_key(one, ["business_id", "date"]).collect())
    b = sorted(tuple(r) for r in add_surrogate_key(seven, ["business_id", "date"], partitions=5).collect())
    assert a == b
    ids = [r[0] for r in a]
    assert ids == list(range(1, 201))
    first = min(a, key=lambda r: r[0])
    assert first[1:] == ("b0", None)  # nulls sort first


def test_surrogate_keys_continue_from_start(spark):
    df = spark.createDataFrame([("a",), ("b",)], "x string")
    assert [r[0] for r in add_surrogate_key(df, ["x"], start=11).orderBy("id").collect()] == [11, 12]
    assert [r[0] for r in add_surrogate_key(df, ["x"], start=11, bounded=True).orderBy("id").collect()] == [11, 12]


def test_conform_flags_values_that_do_not_fit(spark):
    long_name = "n" * 1025
    rows = [
        ("ok", 1, 10, 4.5, 36.1, -115.2, "name"),
        ("big", 1, 40000, 4.5, 36.1, -115.2, "name"),
        ("stars", 1, 10, 10.0, 36.1, -115.2, "name"),
        ("long", 1, 10, 4.5, 36.1, -115.2, long_name),
        ("round", 1, 10, 1.005, 36.1, -115.2, "name"),
        ("nulls", None, None, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, "id string, is_open long, review_count long, stars double, "
                                     "latitude double, longitude double, name string")
    kept, rejected = conform(df, BUSINESS)
    assert {r.id for r in rejected.collect()} == {"big", "stars", "long"}
    got = {r.id: r.stars for r in kept.collect()}
    assert got["round"] == Decimal("1.01")
    assert got["nulls"] is None


def test_key_and_reference_violations(spark):
    parent = spark.createDataFrame([("a",), ("b",), ("b",), (None,)], "id string")
    pk = {(r.key_value, r.rows) for r in primary_key_violations(parent, "id").collect()}
    assert pk == {("b", 2), (None, 1)}
    child = spark.createDataFrame([("a", 1), ("zz", 2), (None, 3), ("zz", 4)], "business_id string, w int")
    fk = [tuple(r) for r in foreign_key_violations(child, "business_id", parent, "id").collect()]
    assert fk == [("zz", 2)]


def test_latest_versions(spark):
    rows = [
        ("r1", "2020-01-01 00:00:00", 1), ("r1", "2020-02-01 00:00:00", 2),
        ("r2", "2020-01-01 00:00:00", 1), ("r2", "2020-01-01 00:00:00", 1),
        ("r3", "2020-03-01 00:00:00", 1), ("r3", "2020-03-01 00:00:00", 2),
        (None, "2020-01-01 00:00:00", 9),
    ]
    df = spark.createDataFrame(rows, "id string, date string, v int").withColumn(
        "date", F.col("date").cast("timestamp_ntz"))
    got = sorted((r.id, r.v) for r in latest_versions(df).collect())
    assert got == [("r1", 2), ("r2", 1)]


def test_projection_and_renaming_keep_order(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    assert project(df, ["c", "a"]).columns == ["c", "a"]
    assert project(df, drop=["b", "none"]).columns == ["a", "c"]
    assert project(df, ["b", "a"], ["a"]).columns == ["b"]
    renamed = rename_columns(df, {"a": "x", "none": "y"})
    assert renamed.columns == ["x", "b", "c"] and tuple(renamed.first()) == (1, 2, 3)


def test_copies_are_counted_where_they_are_collapsed(spark):
    rows = [("a", 1)] * 3 + [("b", 1), ("b", 2), ("b", 2)] + [(None, 1)] * 2
    kept, rejected = collapse_and_check_key(spark.createDataFrame(rows, "id string, v int"), "id")
    assert [tuple(r) for r in kept.select("id", "v", COPIES).collect()] == [("a", 1, 3)]
    assert sorted(map(tuple, rejected.select("v", COPIES, "failed_rule").collect())) == [
        (1, 1, "id repeated"), (1, 2, "id null"), (2, 2, "id repeated")]


def test_rows_with_a_key_of_their_own_are_not_shuffled_to_check_it(spark):
    rows = spark.range(0, 100, 1, 4).selectExpr("cast(id as string) AS id", "cast(id div 25 as int) AS part")
    kept, rejected = collapse_and_check_key(rows, "id")
    places = kept.select("part", F.spark_partition_id().alias("now")).collect()
    assert len(places) == 100 and all(r.part == r.now for r in places)
    assert rejected.isEmpty()


def _scans(df):
    return df._jdf.queryExecution().executedPlan().toString().count("FileScan")


def test_checked_rows_read_their_input_once(spark, tmp_path):
    rows = [("a", 1), ("a", 1), ("b", 1), ("b", 2), (None, 1), ("c", 3)]
    spark.createDataFrame(rows, "id string, v int").write.parquet(str(tmp_path / "rows"))
    kept, rejected = collapse_and_check_key(spark.read.parquet(str(tmp_path / "rows")), "id")
    assert (_scans(kept), _scans(rejected)) == (1, 0)
    assert sorted(map(tuple, kept.collect())) == [("a", 1, 2), ("c", 3, 1)]


def test_references_to_several_parents_are_checked_together(spark, tmp_path):
    rows = [("b1", "u1"), ("b1", "gone"), ("gone", "u1"), ("gone", "gone"), (None, "gone"), ("b1", None), ("u1", "u1")]
    spark.createDataFrame(rows, "business_id string, user_id string").write.parquet(str(tmp_path / "rows"))
    parents = [spark.createDataFrame([(i,), (i,), (None,)], "id string") for i in ("b1", "u1")]
    kept, rejected = drop_dangling(spark.read.parquet(str(tmp_path / "rows")), ["business_id", "user_id"], parents, "id")
    assert (_scans(kept), _scans(rejected)) == (1, 1)
    assert set(map(tuple, kept.collect())) == {("b1", "u1"), ("b1", None)}
    assert set(map(tuple, rejected.collect())) == {
        ("b1", "gone", "user_id has no parent"), ("gone", "u1", "business_id has no parent"),
        ("gone", "gone", "business_id has no parent"), (None, "gone", "user_id has no parent"),
        ("u1", "u1", "business_id has no parent")}


def test_numbered_rows_are_counted_once(spark):
    rows = spark.createDataFrame([(3,), (1,), (2,)], "x int")
    plan = add_surrogate_key(rows, ["x"], partitions=2)._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan and "Window" not in plan
