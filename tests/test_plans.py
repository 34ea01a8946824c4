"""Physical plans: native expressions only, pruned scans, broadcast weather, no global funnels."""

from __future__ import annotations

import re

from conftest import data_dir
from starmart.plans import activity, ods, search
from starmart.sources.feeds import read_feed


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_words_of_reviews_are_counted_within_their_rows(spark):
    # Made-up reviews.
    texts = {"a": "Soup, soup; cold SOUP and bread", "b": "x", "c": "!!", "d": None, "e": "b a b"}
    counts = search.word_counts(spark.createDataFrame(list(texts.items()), "id string, text string"))
    assert "Aggregate" not in _plan(counts) and "Exchange" not in _plan(counts)
    assert sorted(map(tuple, counts.select("id", "word", "times", "length").collect())) == [
        ("a", "and", 1, 6), ("a", "bread", 1, 6), ("a", "cold", 1, 6), ("a", "soup", 3, 6), ("b", "x", 1, 1),
        ("e", "a", 1, 3), ("e", "b", 2, 3)]


def test_filters_reach_the_scan(spark):
    root = data_dir("sf0.01")
    df = ods.ods_review(read_feed(spark, root, "review"))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(date), IsNotNull(business_id)" in plan


def test_activity_plans_shuffle_no_text_and_run_no_python(spark):
    root = data_dir("sf0.01")
    for fn in (activity.top_businesses_per_city_query, activity.category_counts_query,
               activity.busiest_review_days_query, activity.state_city_review_rollup_query):
        plan = fn(spark, root)._jdf.queryExecution().explainString(
            spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
        assert "EvalPython" not in plan
        exchanged = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
        assert exchanged and not any(re.search(r"\btext#", columns) for columns in exchanged)


def test_staged_partitions_keep_their_order(spark):
    from starmart.operators.columns import sort_partitions, spread_partitions

    df = spark.range(1000).selectExpr("cast(id * 7919 % 1000 as int) as k")
    out = sort_partitions(spread_partitions(df, 5), ["k"])
    assert out.rdd.getNumPartitions() == 5
    for part in out.rdd.glom().collect():
        ks = [r.k for r in part]
        assert ks == sorted(ks)


def test_reference_check_does_not_shuffle_the_child(spark):
    from starmart.operators.contracts import drop_dangling

    child = spark.range(5000).selectExpr("cast(id % 3 as string) as business_id", "id")
    parent = spark.createDataFrame([("0",), ("1",)], "id string")
    kept, rejected = drop_dangling(child, "business_id", parent, "id")
    plan = _plan(kept)
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan
    assert kept.count() + rejected.count() == 5000
    assert {r.business_id for r in rejected.select("business_id").distinct().collect()} == {"2"}
