"""Model quality on held-out rows, and the weather fit against least squares."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from conftest import data_dir
from starmart.plans import activity, models, ods
from starmart.session import materialize
from starmart.sources.feeds import read_feed


def test_weather_regression_matches_least_squares(spark):
    root = data_dir("sf0.01")
    reviews = activity.latest_reviews(ods.ods_review(read_feed(spark, root, "review")))
    daily = activity.daily_review_weather(
        reviews, ods.ods_temperature(read_feed(spark, root, "temperature")),
        ods.ods_precipitation(read_feed(spark, root, "precipitation")))
    rows = daily.where("avg_stars is not null and max_temp is not null and precipitation is not null").collect()
    x = np.array([[1.0, r.max_temp, float(r.precipitation)] for r in rows])
    y = np.array([r.avg_stars for r in rows])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    got = models.weather_effect_regression(daily).first()
    assert got.days == len(rows)
    assert np.allclose([got.intercept, got.b_temp, got.b_precip], beta, rtol=1e-6, atol=1e-9)


def test_rating_from_text_beats_majority(spark, tmp_path):
    root = data_dir("sf0.01")
    reviews = activity.latest_reviews(ods.ods_review(read_feed(spark, root, "review")))
    pred = models.star_rating_from_text(reviews, str(tmp_path / "model"))
    truth = reviews.where("stars is not null").select(
        "id", "date", (models.star_label() + 1).alias("y"))
    train = truth.where(F.col("date") < F.lit(models.HOLDOUT_START).cast("timestamp_ntz"))
    majority = train.groupBy("y").count().orderBy(F.desc("count"), "y").first()["y"]
    j = pred.join(truth, "id")
    r = j.agg(F.avg((F.col("predicted_stars") == F.col("y")).cast("double")).alias("acc"),
              F.avg(F.abs(F.col("predicted_stars") - F.col("y"))).alias("mae"),
              F.avg((F.col("y") == majority).cast("double")).alias("base_acc"),
              F.avg(F.abs(F.col("y") - majority)).alias("base_mae")).first()
    assert r.acc >= r.base_acc + 0.10
    assert r.mae < r.base_mae
    assert models.load_rating_model(str(tmp_path / "model")) is not None


def test_closures_are_ranked_better_than_chance(spark):
    root = data_dir("sf0.01")
    scored = models.business_open_classifier_query(spark, root).join(
        activity.distinct_businesses(read_feed(spark, root, "business")).select("business_id", "is_open"), "business_id")
    rows = [(r.p_open, r.is_open) for r in scored.where("is_open is not null").collect()]
    opened, closed = ([p for p, is_open in rows if is_open == k] for k in (1, 0))
    wins = sum((a > b) + 0.5 * (a == b) for a in opened for b in closed)
    assert wins / (len(opened) * len(closed)) >= 0.60


def test_closures_are_predicted_after_counts_were_observed(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get["n"] == 3
    root = data_dir("sf0.001")
    held = activity.distinct_businesses(read_feed(spark, root, "business")).where(models.is_held_out_business())
    rows = models.business_open_classifier_query(spark, root).collect()
    assert len(rows) == held.count() and all(0 <= r.p_open <= 1 for r in rows)


def test_votes_to_predict_do_not_reach_the_prediction(spark):
    reviews = activity.latest_reviews(ods.ods_review(read_feed(spark, data_dir("sf0.001"), "review")))
    later = F.year("date") == 2023
    raised = reviews.withColumn("useful", F.when(later, F.col("useful") + 5).otherwise(F.col("useful")))
    before, after = ({r.id: r.predicted_useful for r in models.useful_votes_regression(df).collect()}
                     for df in (reviews, raised))
    assert set(before) == {r.id for r in reviews.where(later & (F.col("useful") >= 0)).collect()}
    assert all(after[k] == pytest.approx(v, abs=1e-6) and v >= 0 for k, v in before.items())


def test_segments_cover_each_user_once(spark):
    root = data_dir("sf0.001")
    users = read_feed(spark, root, "users").where("user_id is not null").select("user_id").distinct()
    found = models.user_segments_query(spark, root)
    assert found.count() == found.join(users, "user_id").count() == users.count()
    assert found.where("segment is null or segment < 0 or segment > 5").count() == 0


def test_reviews_without_words_have_no_topic(spark):
    # Made-up reviews.
    rows = [(str(k), "pasta sauce dinner" if k % 2 else "haircut salon stylist") for k in range(40)]
    df = spark.createDataFrame([*rows, ("none", None), ("blank", ""), ("signs", "!! 12")], "id string, text string")
    got = {r.id: r for r in models.review_topics(df, k=2).collect()}
    assert len(got) == 43
    for k, r in got.items():
        assert (r.topic is None and r.topic_weight is None) == (not k.isdigit())


def test_topics_are_learned_from_stored_counts(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(models, "materialize", lambda df: stored.append(df.columns) or materialize(df))
    # Made-up reviews.
    models.review_topics(spark.createDataFrame([("a", "good soup"), ("b", "long wait")], "id string, text string"), k=2)
    assert any("_counts" in columns for columns in stored)
