"""Rows that must be set aside, rows that must pass, and invariants of the load."""

from __future__ import annotations

from decimal import Decimal

from starmart.plans import ods
from starmart.schemas import BUSINESS_RAW, PRECIPITATION_RAW, REVIEW_RAW, TIP_RAW, USERS_RAW

GOOD_DATE = "2020-01-05 10:00:00"

# Made-up tip rows: (user_id, business_id, text, date, compliment_count) and the rule each must fail.
TIP_DEFECTS = [
    (("u1", None, "t", GOOD_DATE, "1"), "business_id null"),
    ((None, "b1", "t", GOOD_DATE, "1"), "user_id null"),
    (("u1", "b1", "t", GOOD_DATE, "many"), "compliment_count null"),
    (("u1", "b1", "t", "yesterday", "1"), "date null"),
    (("u1", "b 1", "t", GOOD_DATE, "1"), "business_id has space"),
    (("u 1", "b1", "t", GOOD_DATE, "1"), "user_id has space"),
    (("u1", "Correct", "t", GOOD_DATE, "1"), "business_id denied"),
    (("u1", "Donuts", "t", GOOD_DATE, "1"), "business_id denied"),
    (("u1", "BOO", "t", GOOD_DATE, "1"), "business_id denied"),
    (("u1", "And", "t", GOOD_DATE, "1"), "business_id denied"),
    (("u1", "Wells", "t", GOOD_DATE, "1"), "business_id denied"),
]

# Made-up review rows: the field replaced in an otherwise valid row, and the rule it must fail.
REVIEW_DEFECTS = [
    ({"user_id": None}, "user_id null"),
    ({"date": None}, "date null"),
    ({"business_id": "b 1"}, "business_id has space"),
    ({"business_id": None}, "business_id null"),
    ({"user_id": "u 1"}, "user_id has space"),
    ({"date": "2020.01.05 10:00:00"}, "date has point"),
    ({"date": "2020-01-05"}, "date length"),
    ({"date": "great food and wine"}, "date has vowel"),
    ({"date": "2020-02-30 00:00:00"}, "date invalid"),
]


def _review(**changes):
    row = {"review_id": "r1", "user_id": "u1", "business_id": "b1", "stars": "4.0", "useful": "1",
           "funny": "0", "cool": "0", "text": "fine", "date": GOOD_DATE}
    row.update(changes)
    return tuple(row[f] for f in REVIEW_RAW.fieldNames())


def test_tip_defects_are_set_aside_with_their_rule(spark):
    df = spark.createDataFrame([r for r, _ in TIP_DEFECTS], TIP_RAW)
    assert ods.ods_tip(df).count() == 0
    got = sorted(r.failed_rule for r in ods.tip_rule_rejections(df).collect())
    assert got == sorted(rule for _, rule in TIP_DEFECTS)


def test_review_defects_are_set_aside_with_their_rule(spark):
    df = spark.createDataFrame([_review(**c) for c, _ in REVIEW_DEFECTS], REVIEW_RAW)
    assert ods.ods_review(df).count() == 0
    got = sorted(r.failed_rule for r in ods.review_rule_rejections(df).collect())
    assert got == sorted(rule for _, rule in REVIEW_DEFECTS)


def test_rows_that_must_pass(spark):
    tips = spark.createDataFrame([("u1", b, "t", GOOD_DATE, c) for b, c in
                                  [("BOOK", "1"), ("Andy", "1"), ("corr1", "1"), ("Wellsville", "3.7")]], TIP_RAW)
    kept = {r.business_id: r.compliment_count for r in ods.ods_tip(tips).collect()}
    assert kept == {"BOOK": 1, "Andy": 1, "corr1": 1, "Wellsville": 3}

    reviews = spark.createDataFrame([_review(stars="five"), _review(review_id="r2", date="2020-02-29 23:59:59")],
                                    REVIEW_RAW)
    got = {r.id: (r.stars, r.date_string) for r in ods.ods_review(reviews).collect()}
    assert got == {"r1": (None, "20200105"), "r2": (Decimal("4.00"), "20200229")}

    user = tuple([None] * len(USERS_RAW.fieldNames()))
    user = ("u1", "n", 1, "unknown") + user[4:]
    users = spark.createDataFrame([user], USERS_RAW)
    assert [r.member_since for r in ods.ods_users(users).collect()] == [None]

    precip = spark.createDataFrame([("20200101", "T", 0.1), ("20200102", " 0.25 ", 0.1)], PRECIPITATION_RAW)
    assert sorted((r.date, r.precipitation) for r in ods.ods_precipitation(precip).collect()) == [
        ("20200101", None), ("20200102", Decimal("0.250"))]

    business = spark.createDataFrame(
        [("b1", "1 Main", None, "x", "c", None, 1, 36.0, -115.0, "n", "02134", 5, 4.5, "NV")], BUSINESS_RAW)
    assert [r.postal_code for r in ods.ods_business(business).collect()] == ["02134"]
    hours = ods.ods_hours(business).collect()
    assert len(hours) == 1 and hours[0].business_id == "b1" and hours[0].Monday is None
