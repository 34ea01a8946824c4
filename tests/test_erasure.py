"""Erasing users: stops in either part, and no file may name them afterwards."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.dataset as ds
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from starmart.plans import erasure, jobs
from starmart.schemas import REVIEW, TIP, USER
from starmart.sources.feeds import read_feeds
from starmart.sources.store import ParquetStore


def _all_text(folder: str) -> str:
    """Every text in every data file below a folder, whether or not a table still lists the file."""
    found = []
    for at, _, names in os.walk(folder):
        for name in names:
            path = os.path.join(at, name)
            if name.endswith(".csv"):
                with open(path, encoding="utf-8") as file:
                    found.append(file.read())
            elif name.endswith(".parquet"):
                table = ds.dataset(path).to_table()
                found += [str(v) for c in table.columns if pa.types.is_string(c.type) for v in c.to_pylist()]
    return "\n".join(found)


def test_erased_users_are_gone_after_two_stops(spark, tmp_path, monkeypatch):
    staging_root, store = str(tmp_path / "staging"), ParquetStore(spark, str(tmp_path / "store"))
    feeds = read_feeds(spark, data_dir("sf0.001"))
    jobs.run_warehouse(spark, feeds, staging_root, store.root)
    before = {spec.name: sorted(map(str, store.read(spec).collect())) for spec in (USER, TIP, REVIEW)}
    users = feeds["users"].select("user_id").where(F.col("user_id").rlike("^[0-9a]")).union(
        spark.createDataFrame([(None,), ("nobody",)], "user_id string"))
    gone = {r.user_id for r in users.distinct().collect() if r.user_id and r.user_id != "nobody"}
    assert gone and all(i in _all_text(str(tmp_path)) for i in gone)

    def stop_after(calls, original):
        left = iter(range(calls))

        def step(*args):
            if next(left, None) is None:
                raise InterruptedError
            return original(*args)
        return step

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(erasure, "_without", stop_after(3, erasure._without))
        erasure.erase_users(spark, users, staging_root, store, "one")
    assert {s.name: sorted(map(str, store.read(s).collect())) for s in (USER, TIP, REVIEW)} == before
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(erasure._Place, "write", stop_after(4, erasure._Place.write))
        erasure.erase_users(spark, users, staging_root, store, "one")
    report = {r.table_name: r for r in erasure.erase_users(spark, users, staging_root, store, "one").collect()}

    left = _all_text(str(tmp_path))
    assert not [i for i in gone if i in left]
    for spec in (TIP, REVIEW):
        kept = [r for r in before[spec.name] if not any(f"user_id='{i}'" in r for i in gone)]
        assert sorted(map(str, store.read(spec).collect())) == kept
        assert report[spec.name].rows_after == len(kept) == report[spec.name].rows_before - report[spec.name].rows_removed
    assert report["user"].rows_removed == sum(f"id='{i}'" in r for r in before["user"] for i in gone)
    again = erasure.erase_users(spark, users, staging_root, store, "one").collect()
    assert {r.table_name: r for r in again} == report


def test_friends_keep_their_order(spark, tmp_path):
    # Made-up users; ids may hold characters that JSON escapes.
    lists = ["a, b,c ,a", "a", "None", None, "b, d", 'x"y, a, z']
    rows = spark.createDataFrame([(f"u{i}", friends) for i, friends in enumerate(lists)], "id string, friends string")
    listed = spark.createDataFrame([("a",), ("c",), ("u4",)], "erased string")
    place = erasure._Place("user", "", "", F.col("id"), "friends")
    got = {r.id: (r.friends, r._changed) for r in erasure._without(rows, place, listed).collect()}
    assert got == {"u0": ("b", True), "u1": ("None", True), "u2": ("None", False), "u3": (None, False),
                   "u5": ('x"y, z', True)}

    record = rows.select(F.lit("rule").alias("failed_rule"), F.to_json(F.struct("id", "friends")).alias("record"))
    place = erasure._Place("quarantine_user", "", "", F.get_json_object("record", "$.id"), "record")
    stored = {r.id: r.friends for r in erasure._without(record, place, listed).select(
        F.from_json("record", "id string, friends string").alias("r")).select("r.*").collect()}
    assert stored == {i: friends for i, (friends, _) in got.items()}


def test_one_pass_finds_users_and_friends_that_are_left(spark, tmp_path):
    # Made-up users.
    rows = spark.createDataFrame([("u1", "a, b"), ("c", None), ("u2", "None"), (None, "d")], "id string, friends string")
    rows.write.parquet(str(tmp_path / "users"))
    users, place = spark.read.parquet(str(tmp_path / "users")), erasure._Place("user", "", "", F.col("id"), "friends")
    for erased, found in ((["b"], {"b"}), (["c", "d"], {"c", "d"}), (["x", "None"], {"None"}), (["x"], set())):
        left = erasure._still_named(users, place, spark.createDataFrame([(i,) for i in erased], "erased string"))
        assert left._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
        assert {r.erased for r in left.collect()} == found
