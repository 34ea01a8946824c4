"""Approximate reports against exact answers, and the sampling bound."""

from __future__ import annotations

import math
import os
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from starmart.plans import activity, approx, ods, review_texts
from starmart.sources.feeds import read_feed


@pytest.fixture(scope="module")
def reviews(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    return ods.ods_review(read_feed(spark, root, "review")).cache()


def test_distinct_reviewers_within_bounds(reviews):
    est = {r.business_id: r.reviewers for r in approx.approx_distinct_reviewers(reviews).collect()}
    exact = {r[0]: r[1] for r in reviews.where("business_id is not null").groupBy("business_id")
             .agg(F.count_distinct("user_id")).collect()}
    assert set(est) == set(exact)
    for k, v in exact.items():
        if v <= 10:
            assert est[k] == v
        assert abs(est[k] - v) <= 0.15 * v


def test_heavy_businesses_bounds(reviews):
    got = {r.business_id: r.reviews for r in approx.approx_heavy_businesses(reviews).collect()}
    counts = {r[0]: r[1] for r in reviews.where("business_id is not null").groupBy("business_id").count().collect()}
    n = sum(counts.values())
    for b, c in counts.items():
        if c >= 0.01 * n:
            assert b in got
        if c < 0.009 * n:
            assert b not in got
    for b, e in got.items():
        assert abs(e - counts[b]) <= 0.001 * n


def test_length_quantiles_rank_bound(reviews):
    latest = activity.latest_reviews(reviews).withColumn("text_length", F.length("text"))
    rows = approx.approx_review_length_quantiles(latest).collect()
    for r in rows:
        lengths = sorted(len(t) for (t,) in latest.where(F.col("stars") == r.stars)
                         .where("text is not null").select("text").collect())
        n = len(lengths)
        assert r.reviews == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in lengths
            lo = sum(1 for x in lengths if x < v)
            hi = sum(1 for x in lengths if x <= v)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_sample_bound_and_determinism(reviews):
    latest = activity.latest_reviews(reviews)
    a = approx.sample_by_stars(latest)
    b = approx.sample_by_stars(latest.repartition(5))
    assert sorted(r.id for r in a.collect()) == sorted(r.id for r in b.collect())
    sizes = {r.stars: r["count"] for r in a.groupBy("stars").count().collect()}
    for r in latest.groupBy("stars").count().collect():
        n, k = r["count"], sizes.get(r.stars, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1


def _shingles(text):
    words = text.lower().split()
    return {" ".join(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else None


def test_near_duplicates_against_all_pairs(reviews):
    latest = activity.latest_reviews(reviews)
    docs = {r.id: _shingles(r.text) for r in latest.where("text is not null").select("id", "text").collect()}
    docs = {k: v for k, v in docs.items() if v}
    index = {}
    for k, s in docs.items():
        for sh in s:
            index.setdefault(sh, []).append(k)
    pairs = set()
    for ids in index.values():
        pairs.update(combinations(sorted(ids), 2))
    want = {}
    for a, b in pairs:
        sim = len(docs[a] & docs[b]) / len(docs[a] | docs[b])
        if sim >= 0.8:
            want[(a, b)] = sim
    got = {(r.id_a, r.id_b): r.similarity for r in approx.near_duplicate_pairs(latest).collect()}
    for key, sim in got.items():
        assert key in want and abs(sim - want[key]) < 1e-12
    assert len(got) >= 0.9 * len(want)


def test_copies_of_one_text_give_every_pair(spark):
    # Made-up reviews: many copies of one text and a near copy of it.
    text = " ".join(f"word{k}" for k in range(60))
    rows = [(f"r{k:03d}", text) for k in range(300)] + [("s", text + " more"), ("t", "too short"), ("u", None)]
    got = approx.near_duplicate_pairs(spark.createDataFrame(rows, "id string, text string")).collect()
    assert len(got) == len({(r.id_a, r.id_b) for r in got}) == 301 * 300 // 2
    assert all(r.id_a < r.id_b and r.similarity >= 0.8 for r in got)


def test_copied_reviews_form_groups(spark):
    # Made-up reviews: a text posted many times, a chain of near copies of it, and another text.
    words = [f"word{k}" for k in range(60)]
    texts = [" ".join(words)] * 200 + [" ".join([*words, "one"]).upper(), "\t".join([*words, "one", "two"])]
    rows = [(f"r{k:03d}", f"u{k % 7}" if k % 10 else None, t) for k, t in enumerate(texts)]
    rows += [("a", "x", "some other text that nobody else wrote"), ("b", "x", "too short"), ("c", "y", "too short"),
             ("d", "y", None)]
    got = review_texts.copied_review_groups(spark.createDataFrame(rows, "id string, user_id string, text string"))
    assert sorted(map(tuple, got.collect())) == [(f"r{k:03d}", "r000", 202, 7) for k in range(202)]
