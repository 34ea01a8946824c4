"""Streams of app reviews: any cut into batches, late rows and restarts give the result of the whole tables."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from starmart.schemas import REVIEW_RAW
from starmart.streaming import app_reviews

START = datetime(2023, 1, 2, 3)


def _texts(at: datetime) -> str:
    return at.strftime("%Y-%m-%d %H:%M:%S")


def _made_up_ratings(rng: random.Random) -> list[tuple]:
    """Weekly deliveries whose ratings drop and recover, with copies and rows that do not count."""
    rows = []
    for week in range(12):
        delivered = START + timedelta(weeks=week)
        for k in range(18):
            business = rng.choice(["b1", "b2"])
            good = (week // 3) % 2 == (business == "b2")
            rows.append((f"r{week}-{k}", "u", business, float(rng.choice([4, 5] if good else [1, 2, 3])),
                         _texts(delivered - timedelta(hours=rng.randrange(900))), _texts(delivered)))
        rows += [rows[-1], ("bad", "u", "b1", None, _texts(delivered), _texts(delivered)),
                 ("day", "u", "b1", 1.0, "2023-02-30 00:00:00", _texts(delivered))]
    return rows


def _expected_alarms(rows: list[tuple]) -> set[tuple]:
    found = set()
    for business in ("b1", "b2"):
        rated = sorted({(r[5], r[4], r[0], r[3]) for r in rows
                        if r[2] == business and r[3] and not r[4].startswith("2023-02-30")})
        stars = [r[3] for r in rated]
        was = False
        for i in range(19, len(rated)):
            earlier, recent = sum(stars[i - 19:i - 9]), sum(stars[i - 9:i + 1])
            low = earlier - recent >= 10
            if low and not was:
                found.add((business, rated[i][2], rated[i][0], recent / 10, earlier / 10))
            was = low
    return found


@pytest.mark.parametrize("batch_rows", [25, 90])
def test_alarms_do_not_depend_on_batches(spark, tmp_path, batch_rows):
    rows = _made_up_ratings(random.Random(3))
    expected = _expected_alarms(rows)
    assert len(expected) >= 3
    # Within a delivery, any order; the last row closes the last delivery.
    rng = random.Random(batch_rows)
    rows = sorted(rows, key=lambda r: (r[5], rng.random())) + [(None,) * 5 + ("2030-01-01 00:00:00",)]
    stops = [len(rows) // 2, len(rows)]
    at = 0
    for stop in stops:
        while at < stop:
            part = rows[at:min(at + batch_rows, stop)]
            spark.createDataFrame(part, app_reviews.APP_REVIEW).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
            at += len(part)
        stream = spark.readStream.schema(app_reviews.APP_REVIEW).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/in")
        app_reviews.start_rating_alarms(stream, f"{tmp_path}/out", f"{tmp_path}/ck", available_now=True).awaitTermination()
    assert sorted(map(tuple, spark.read.parquet(f"{tmp_path}/out").collect())) == sorted(expected)


def test_alarms_keep_one_state_for_many_businesses(spark, tmp_path):
    at = _texts(START)
    rows = [(f"r{i}", "u", f"b{i}", 4.0, at, at) for i in range(3000)]
    spark.createDataFrame(rows, app_reviews.APP_REVIEW).write.parquet(f"{tmp_path}/in")
    query = app_reviews.start_rating_alarms(spark.readStream.schema(app_reviews.APP_REVIEW).parquet(f"{tmp_path}/in"),
                                            f"{tmp_path}/out", f"{tmp_path}/ck", available_now=True)
    query.awaitTermination()
    assert 0 < query.lastProgress["stateOperators"][0]["numRowsTotal"] <= app_reviews.GROUPS


@pytest.mark.parametrize("lateness", [None, "3000 days"])
def test_opinions_meet_whichever_comes_first(spark, tmp_path, lateness):
    def written(i, user, days, seconds=0, stars="4.0"):
        return (i, user, "b", stars, "1", "0", "0", "text", _texts(START + timedelta(days=days, seconds=seconds)))

    def app(i, user, days):
        return (i, user, "b", 2.0, _texts(START + timedelta(days=days)), _texts(START + timedelta(days=900)))

    # Edited, copied and id-less reviews; pairs exactly a year apart and one second more.
    reviews = [written("w1", "u1", 0), written("w1", "u1", 0), written("w1", "u1", 5, stars="1.0"),
               written(None, "u2", 365), written("w3", "u2", 365, 1), written("w4", "u3", 0)]
    apps = [app("a1", "u1", 30), app("a1", "u1", 30), app("a2", "u2", 0), app("a3", "u4", 0),
            ("a4", "u3", "b", 1.0, "2023-02-30 00:00:00", _texts(START))]
    want = sorted([("a1", "w1", 4), ("a1", "w1", 1), ("a2", None, 4)], key=str)

    tables = (spark.createDataFrame(reviews, REVIEW_RAW), spark.createDataFrame(apps, app_reviews.APP_REVIEW))
    folders = [f"{tmp_path}/review", f"{tmp_path}/app"]
    for first in (True, False):  # the written reviews of the first half, then everything else after a restart
        part = reviews[:2] if first else reviews[2:]
        spark.createDataFrame(part, REVIEW_RAW).write.mode("append").parquet(folders[0])
        (tables[1].limit(0) if first else tables[1]).write.mode("append").parquet(folders[1])
        streams = [spark.readStream.schema(t.schema).option("maxFilesPerTrigger", 1).parquet(f)
                   for t, f in zip(tables, folders)]
        app_reviews.start_opinion_changes(*streams, f"{tmp_path}/out", f"{tmp_path}/ck", available_now=True,
                                          lateness=lateness).awaitTermination()
    for found in (spark.read.parquet(f"{tmp_path}/out"), app_reviews.opinion_changes(*tables)):
        assert sorted(((r.app_review_id, r.review_id, int(r.review_stars)) for r in found.collect()), key=str) == want
