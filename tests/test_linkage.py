"""Listings of one business are found without its id; branches and neighbours stay apart."""

from __future__ import annotations

import random

from starmart.plans.linkage import candidates, merge_duplicates, same_business

SCHEMA = ("business_id string, name string, address string, city string, state string, latitude double, "
          "longitude double, is_open long, postal_code string")


def _listings(rng: random.Random) -> tuple[list[tuple], set[tuple[str, str]]]:
    """Made-up businesses; every second one is listed again, worse."""
    rows, true = [], set()
    words = ["Corner", "Golden", "Blue", "Lucky", "Grand", "Old", "Cafe", "Diner", "Garage", "Salon", "Books", "Pizza"]
    for i in range(300):
        owner, street = ("".join(rng.choices("abcdeilmnorst", k=6)).title() for _ in range(2))
        name = f"{owner} {rng.choice(words)}" if i % 25 else "Chain Coffee"
        place = (33 + rng.random(), -112 + rng.random())
        row = (f"b{i:03}", name, f"{rng.randrange(10, 9999)} {street} Street", "Tempe ", "AZ", *place, 1, "85281")
        rows.append(row)
        if i % 4 == 0:
            rows.append((f"a{i:03}", name.upper(), row[2][1:], "tempe", "AZ", None, None, 1, None))
            true.add((f"a{i:03}", row[0]))
        elif i % 4 == 2:
            rows.append((f"a{i:03}", name[0] + name[2:], None, "Tempe", "AZ", round(place[0], 2), round(place[1], 2), 1, None))
            true.add((f"a{i:03}", row[0]))
    return rows, true


def test_second_listings_are_found(spark, tmp_path):
    rows, true = _listings(random.Random(5))
    business = spark.createDataFrame(rows + rows[:3] + [("z1", None, None, None, None, None, None, 0, None)], SCHEMA)
    compared = candidates(business.dropDuplicates(["business_id"])).count()
    assert compared < 3 * len(rows)

    reviews = spark.createDataFrame([(i, r[0]) for i, r in enumerate(rows * 2)] + [(-1, "unknown"), (-2, None)],
                                    "id long, business_id string")
    got = merge_duplicates(spark, business, reviews, f"{tmp_path}/reviews").collect()
    assert len(got) == len(rows) + 1
    found = {(r.kept_id, r.business_id) for r in got if r.kept_id != r.business_id}
    assert len(found & true) >= 0.95 * len(true) and len(found & true) >= 0.97 * len(found)
    assert not any(r.reviews for r in got if r.business_id != r.kept_id)
    assert sum(r.reviews for r in got) == 2 * len(rows)
    stored = {r.id: r.business_id for r in spark.read.parquet(f"{tmp_path}/reviews").collect()}
    kept = {r.business_id: r.kept_id for r in got}
    assert stored == {r.id: kept.get(r.business_id, r.business_id) for r in reviews.collect()}
    assert same_business(business.limit(0)).count() == 0


def test_keys_of_listings_are_not_sent_to_every_task(spark):
    business = spark.createDataFrame(_listings(random.Random(6))[0], SCHEMA)
    assert "BroadcastHashJoin" not in candidates(business)._jdf.queryExecution().executedPlan().toString()
