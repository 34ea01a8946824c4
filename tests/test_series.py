"""As-of joins and spells against a search day by day, with ties, gaps and nulls."""

from __future__ import annotations

import random
from datetime import date, timedelta

from starmart.operators.series import join_last_known, spells

START = date(2019, 12, 28)


def test_last_known_reading_equals_a_search(spark):
    rng = random.Random(7)
    readings = {(g, START + timedelta(rng.randrange(60))): rng.randrange(100) for g in "ab" for _ in range(12)}
    rows = [(i, rng.choice(["a", "b", "c", None]), rng.choice([None] + [START + timedelta(rng.randrange(-5, 90))] * 9))
            for i in range(400)] + [(0, "a", START)] * 2
    got = join_last_known(
        spark.createDataFrame(rows, "id int, state string, day date"),
        spark.createDataFrame([(*k, v) for k, v in readings.items()], "state string, day date, value int"),
        "state", "day", "since").collect()
    expected = []
    for i, state, day in rows:
        known = max((d for g, d in readings if g == state and day and d <= day), default=None)
        expected.append((i, state, day, known, readings.get((state, known))))
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
    assert expected and any(e[3] == e[2] for e in expected) and any(e[1] == "a" and e[2] and e[3] is None for e in expected)


def test_spells_are_the_longest_runs_of_days(spark):
    rng = random.Random(2)
    days = {(k, START + timedelta(rng.randrange(70))) for k in ("hot", "wet") for _ in range(50)}
    df = spark.createDataFrame(list(days) * 2, "kind string, day date")
    got = {tuple(r) for r in spells(df, ["kind"], "day", at_least=3).collect()}
    expected = set()
    for kind, day in days:
        if (kind, day - timedelta(1)) not in days:
            last = day
            while (kind, last + timedelta(1)) in days:
                last += timedelta(1)
            if (length := (last - day).days + 1) >= 3:
                expected.add((kind, day, last, length))
    assert got == expected and expected
    assert spells(df.limit(0), ["kind"], "day").count() == 0
