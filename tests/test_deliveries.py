"""Full deliveries: differences against a full comparison, repeated and stopped loads."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import types as T

from starmart.plans.deliveries import DeliveredTable

SCHEMA = T.StructType([T.StructField("id", T.StringType()), T.StructField("a", T.IntegerType()),
                       T.StructField("b", T.IntegerType()), T.StructField("text", T.StringType())])


def _differences(old: dict, new: dict) -> set[tuple]:
    found = {(i, "added", ()) for i in new.keys() - old.keys()} | {(i, "removed", ()) for i in old.keys() - new.keys()}
    for i in old.keys() & new.keys():
        names = tuple(c for c, x, y in zip(("a", "b", "text"), old[i], new[i]) if x != y)
        if names:
            found.add((i, "changed", names))
    return found


def test_changes_equal_a_full_comparison(spark, tmp_path, monkeypatch):
    rng = random.Random(8)
    old = {f"r{i}": (rng.choice([None, 0, 5]), rng.choice([None, 0, 5]), rng.choice([None, "", "x"])) for i in range(600)}
    new = {i: v for i, v in old.items() if rng.random() > 0.02} | {f"n{i}": (1, None, "new") for i in range(9)}
    # Values that change places between columns of one type, and null beside empty.
    new |= {"r1": (None, 7, None), "r2": (7, None, ""), "r3": (7, None, "x ")}
    old |= {"r1": (7, None, None), "r2": (7, None, None), "r3": (7, None, "x")}

    def frame(rows: dict):
        return spark.createDataFrame([(i, *v) for i, v in rows.items()], SCHEMA).repartition(3)

    def loaded(table: DeliveredTable, rows: dict, name: str) -> set[tuple]:
        return {(r.id, r.change, tuple(r.changed_columns)) for r in table.load(frame(rows), name).collect()}

    table = DeliveredTable(spark, f"{tmp_path}/t", SCHEMA, buckets=4)
    assert loaded(table, old, "one") == _differences({}, old)
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        def stop(*args):
            raise InterruptedError
        patched.setattr(type(table.log), "record", stop)
        loaded(table, new, "two")
    assert {r.id: tuple(r)[1:] for r in table.table().collect()} == old
    assert loaded(table, new, "two") == _differences(old, new)
    assert {r.id: tuple(r)[1:] for r in table.table().collect()} == new
    again = DeliveredTable(spark, f"{tmp_path}/t", SCHEMA)
    assert again.buckets == 4 and loaded(again, new, "two") == set()
    assert loaded(again, old, "three") == _differences(new, old)
    assert loaded(again, {}, "none") == _differences(old, {}) and again.table().count() == 0
