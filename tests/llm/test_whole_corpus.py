"""Whitening, sharding and runs: exact sums, the optimal capacity and brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import repetition, sharding, whitening


# ---------------------------------------------------------------- whitening


@pytest.mark.parametrize("spectrum", [
    np.arange(1, 33), np.r_[np.ones(10), 1 + 1e-9 * np.arange(10), 5 * np.ones(12)],
    np.r_[np.zeros(12), np.logspace(-12, 0, 20)], np.zeros(4), np.array([1, 1 + 1e-7, 1 + 2e-7, 3])],
    ids=["apart", "clustered", "vanishing", "zero", "near single precision"])
def test_eigenvectors_hold_beyond_double_precision(spectrum):
    size = len(spectrum)
    turn = np.linalg.qr(np.random.default_rng(5).normal(size=(size, size)))[0].astype(np.longdouble)
    for _ in range(3):
        turn = turn + turn @ (np.eye(size) - turn.T @ turn) / 2
    matrix = (turn * spectrum.astype(np.longdouble)) @ turn.T
    matrix = (matrix + matrix.T) / 2
    values, vectors = whitening.eigenpairs(matrix)
    assert np.abs(values - np.sort(spectrum)[::-1]).max() < 1e-15 * max(1, spectrum.max())
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-16 * max(1, spectrum.max())
    assert np.abs(vectors.T @ vectors - np.eye(size)).max() < 1e-17


def test_whitened_vectors_are_uncorrelated_and_odd_rows_left_out(spark):
    draws = np.random.default_rng(2).normal(size=(300, 5)) @ np.diag([9, 3, 1, 0.5, 0]) + 40
    rows = [(i, [float(v) for v in row], "x") for i, row in enumerate(draws)]
    odd = [None, [], [1.0], [1.0, None, 1.0, 1.0, 1.0], [float("nan")] * 5, [float("inf")] * 5, [1e30] * 5]
    df = spark.createDataFrame(rows + rows[:1] + [(1000 + i, v, None) for i, v in enumerate(odd)],
                               "vec_id long, embedding array<double>, whitened string").repartition(3)
    model = whitening.fit(df)
    got = whitening.whiten(df, model)
    assert got.columns == ["vec_id", "embedding", "whitened", "deviation"]
    found = sorted(got.collect())
    assert [r.vec_id for r in found] == [0, 0, *range(1, 300)] and model.n == 301

    x = np.floor(64 * np.array([r.embedding for r in found])).astype(int) + 1_000_000
    assert [r.deviation for r in found] == ((301 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert {r.whitened[4] for r in found} == {None} and model.explained[4] == 0
    values = np.array([r.whitened[:4] for r in found])
    assert np.abs(values.T @ values / 301 - np.eye(4)).max() < 1e-12
    assert whitening.identity_error(got, model) < 1e-10
    expected = np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1]
    assert np.allclose(model.explained, expected / expected.sum(), atol=1e-12)
    assert whitening.fit(df.limit(0)) is None and whitening.fit(df.where("vec_id >= 1000")) is None


def test_large_entries_are_summed_exactly(spark):
    df = spark.createDataFrame([([v, 1.0],) for v in (2.0 ** 45, 1.0, -(2.0 ** 45))], "embedding array<double>")
    model = whitening.fit(df)
    assert model.sums == (3 * whitening.SHIFT + 64, 3 * (whitening.SHIFT + 64))
    assert [r.deviation for r in whitening.whiten(df, model).collect()].count(None) == 2


# ---------------------------------------------------------------- sharding


def smallest_capacity(sizes: list[int], shards: int) -> int:
    def fits(capacity: int) -> bool:
        used, left = 1, capacity
        for size in sizes:
            if size > left:
                used, left = used + 1, capacity
            left -= size
        return used <= shards

    return next(c for c in range(max(sizes), sum(sizes) + 1) if fits(c))


def test_histogram_finds_the_smallest_capacity():
    rng = random.Random(4)
    for _ in range(60):
        # Keys that share their leading digits, so that bars must be split.
        keys = sorted({f"{rng.choice('0f')}{rng.randrange(3)}{rng.getrandbits(20):05x}" for _ in range(rng.randrange(1, 80))})
        sizes = [rng.choice([1, 5, 9, 200]) for _ in keys]
        shards = rng.randrange(1, 9)

        def bars(digits: int, within: set[str] | None = None) -> list[sharding._Bar]:
            names = sorted({k[:digits] for k in keys if within is None or any(k.startswith(w) for w in within)})
            return [sharding._Bar(n, sum(s for k, s in zip(keys, sizes) if k.startswith(n)),
                                  sum(k.startswith(n) for k in keys) == 1) for n in names]

        histogram = sharding.Histogram(bars(1))
        while split := {bar.name for bar in histogram.unclear(shards)}:
            kept = [bar for bar in histogram.bars if bar.name not in split]
            histogram = sharding.Histogram(kept + [b for s in split for b in bars(len(s) + 1, {s})])
        starts = histogram.cuts(shards)
        assert len(starts) == shards - 1 and starts == sorted(starts)
        held = [0] * shards
        for key, size in zip(keys, sizes):
            held[sum(start <= key for start in starts)] += size
        assert max(held) == smallest_capacity(sizes, shards)


def test_shards_keep_equal_texts_together(spark):
    texts = ["copy"] * 200 + [f"text {i}" * (i % 7) for i in range(400)] + [None, "", "long " * 900]
    rows = [(i if i % 50 else None, t, i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot int").repartition(5)
    keyed = docs.select("*", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).alias("size"),
                        sharding.text_key(F.col("text")).alias("key"))
    got = sharding.sharded(keyed, shards=6).toPandas()
    assert len(got) == len(texts) and list(got.columns) == ["doc_id", "text", "size", "shard", "slot"]
    assert set(got["shard"]) == set(range(6))
    assert (got.assign(text=got["text"].fillna("")).groupby("text")["shard"].nunique() == 1).all()
    for _, part in got.groupby("shard"):
        assert sorted(part["slot"]) == list(range(len(part)))
    assert sharding.sharded(keyed.limit(0)).count() == 0
    assert sharding.sharded(keyed.where("text = 'copy'")).select("shard").distinct().count() == 1


# ---------------------------------------------------------------- runs


def reference_runs(sequence: list) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(sequence) // 3 + 1):
        at = period
        while at < len(sequence):
            end = at
            while end < len(sequence) and sequence[end] == sequence[end - period]:
                end += 1
            start, length = at - period, end - at + period
            if length >= max(24, 3 * period) and not any(
                    all(sequence[i] == sequence[i - p] for i in range(start + p, end)) for p in range(1, period)):
                found.append((start, length, period))
            at = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def repetitive(rng: random.Random) -> list[int]:
    """A made-up sequence of few different numbers with repeated and copied parts."""
    sequence = []
    while len(sequence) < rng.randrange(1, 160):
        sequence += [rng.randrange(rng.choice([1, 2, 3])) for _ in range(rng.randrange(1, 14))] * rng.randrange(1, 9)
        sequence += [9] * (rng.random() < 0.3)
        if rng.random() < 0.3:
            sequence += sequence[-rng.randrange(1, len(sequence) + 1):]
    return sequence[:250]


def test_runs_equal_brute_force():
    rng = random.Random(1)
    for _ in range(400):
        sequence = repetitive(rng)
        assert repetition.runs(np.array(sequence)) == reference_runs(sequence)
    assert repetition.runs(np.arange(60_000) % 9_000) == [(0, 60_000, 9_000)]


def test_texts_lose_what_repeats(spark):
    rng = random.Random(3)
    texts = [" ".join(f"w{n}" for n in repetitive(rng)) for _ in range(150)]
    texts += [None, "", " \n", "é  a\tb", "la " * 24, "la " * 23, "la " * 20, "la la " * 30, "la " * 100_000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    got = repetition.collapsed(docs).orderBy("doc_id").collect()
    assert len(got) == len(texts)
    for text, row in zip(texts, got):
        parts = (text or "").encode().split()
        expected = reference_runs(parts) if len(parts) < 1000 else [(0, len(parts), 1)]
        assert [tuple(run) for run in row.runs] == expected
        gone = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert row.collapsed.encode() == b" ".join(p for i, p in enumerate(parts) if i not in gone)
    assert repetition.run_digests(docs.limit(0)).count() == 0
    none = repetition.run_digests(docs.where("text is null")).first()
    assert none.n_runs == 0 and none.start is None and none.runs_sha256 == none.collapsed_sha256
