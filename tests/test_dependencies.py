"""Column dependencies against all sets tried one by one."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from starmart.plans.dependencies import column_dependencies


def _by_brute_force(rows: list[tuple], columns: str, percent: float) -> set[tuple]:
    def exceptions(group: tuple[int, ...], column: int) -> int:
        values = defaultdict(Counter)
        for row in rows:
            values[tuple(row[i] for i in group)][row[column]] += 1
        return sum(sum(c.values()) - max(c.values()) for c in values.values())

    found = {}
    for column in range(len(columns)):
        for size in range(len(columns)):
            for group in combinations([i for i in range(len(columns)) if i != column], size):
                if not any(c == column and set(g) <= set(group) for g, c in found):
                    if (n := exceptions(group, column)) <= len(rows) * percent / 100:
                        found[group, column] = n
    return {("".join(columns[i] for i in g), columns[c], n) for (g, c), n in found.items()}


@pytest.mark.parametrize("percent", [0, 3])
def test_dependencies_equal_brute_force(spark, percent):
    rng = random.Random(percent)
    rows = []
    for _ in range(200):
        a, b = rng.choice([None, "", "x", "y"]), rng.choice(["p", "P", None])
        noise = rng.random() < 0.02
        rows.append((a, b, f"{a}{b}" if not noise else "odd", rng.choice(["1", "2"]), "same", f"{a}"))
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, e string, f string")
    got = {("".join(r.determinant), r.dependent, r.exceptions)
           for r in column_dependencies(df.repartition(5), list("fedcba"), percent).collect()}
    assert got == _by_brute_force(rows, "abcdef", percent) and len(got) > 5


def test_an_empty_table_leaves_nothing_to_determine(spark):
    df = spark.createDataFrame([], "a string, b int")
    assert {tuple(map(str, r)) for r in column_dependencies(df, ["a", "b"]).collect()} == {("[]", "a", "0"), ("[]", "b", "0")}
