"""Column profiles against exact counts."""

from __future__ import annotations

import os

from starmart.plans import profiles
from starmart.sources.feeds import read_feeds


def test_profile_of_known_values(spark):
    rows = [("a", 1, ("x",)), ("", 1, (None,)), (" \t\n", None, None), (None, 3, None), ("\U0001f600e\u0301", 3, ("x",)),
            ("A\u00a0", 3, None)]
    table = spark.createDataFrame(rows, "name string, n int, hours struct<Monday: string>")
    assert [tuple(r) for r in profiles.profile(table, "t").collect()] == [
        ("t", "name", 6, 1, 2, 3, 5), ("t", "n", 6, 1, None, None, 2), ("t", "hours.Monday", 6, 4, 0, 1, 1)]
    assert [tuple(r) for r in profiles.profile(table.limit(0), "t").collect()] == [
        ("t", "name", 0, 0, 0, None, 0), ("t", "n", 0, 0, None, None, 0), ("t", "hours.Monday", 0, 0, 0, None, 0)]


def test_distinct_values_are_close(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    feeds = read_feeds(spark, root, ("review", "users"))
    for r in profiles.profile_feeds(feeds).collect():
        exact = feeds[r.table_name].where(f"{r.column_name} is not null").select(r.column_name).distinct().count()
        assert abs(r.distinct_values - exact) <= (0.05 * exact if exact > 20 else 0), r
