"""Near duplicates and benchmark leaks against brute force, on small made-up texts."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest
import xxhash

from starmart.llm import decontaminate, simhash

DOCS = "doc_id long, text string, lang string, _id long, row string, key string"


def prose(seed: int, n: int) -> list[str]:
    """Made-up words."""
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghijklm", k=draw.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = []
    for group in range(12):
        words = prose(group, 300)
        for copy in range(4):
            changed = list(words)
            for k in range(copy):
                changed[(37 * (k + 1) * (group + 1)) % 300] = "changed"
            rows.append((group * 10 + copy, " ".join(changed)))
    rows += [(500, None), (501, ""), (502, " \n\t"), (503, "two words"), (503, "two words"), (None, rows[0][1]),
             (504, "TWO\vWORDS"), (505, " ".join(prose(99, 40_000)))]
    return spark.createDataFrame([(i, t, "en", 1, "x", "y") for i, t in rows], DOCS)


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").lower().split()
    shingles = [" ".join(words[i:i + 4]) for i in range(len(words) - 3)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_match_all_pairs(docs):
    rows = simhash.near_duplicates(docs).collect()
    texts = sorted((r.doc_id or -1, reference_fingerprint(r.text)) for r in docs.collect())
    assert sorted((r.doc_id or -1, r.fingerprint % 2**64) for r in rows) == texts
    prints = np.array([r.fingerprint for r in rows]).view(np.uint64)
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in np.flatnonzero(np.bitwise_count(prints ^ prints[i]) <= simhash.MAX_BITS):
            old, new = max(group[i], group[j]), min(group[i], group[j])
            group = [new if g == old else g for g in group]
    for label in set(group):
        members = [r for r, g in zip(rows, group) if g == label]
        ids = [r.doc_id for r in members if r.doc_id is not None]
        assert {r.component_id for r in members} == {min(ids)}


def test_full_buckets_are_split_without_losing_links():
    draw = np.random.default_rng(3)
    near = np.uint64(12345) ^ (np.uint64(1) << draw.integers(0, 64, 60).astype(np.uint64))
    own = np.unique(np.r_[draw.integers(0, 2**63, 200).astype(np.uint64), near])
    def linked(limit):
        found = simhash.links(own, own, np.full(len(own), 2), 64, 4, limit)
        return simhash.spanning(np.concatenate(list(found))).tolist()
    assert linked(10_000) == linked(10**9)


@pytest.mark.parametrize("max_bits", [1, 2, 3, 4])
def test_links_join_what_all_pairs_join(max_bits):
    draw = np.random.default_rng(max_bits)
    own = draw.integers(0, 2**63, 40).astype(np.uint64)
    for _ in range(3):  # chains of fingerprints a few bits apart
        step = np.bitwise_or.reduce(np.uint64(1) << draw.integers(0, 12, (3, len(own))).astype(np.uint64))
        own = np.unique(np.r_[own, own ^ step])
    near = np.bitwise_count(own[:, None] ^ own) <= max_bits
    every = simhash.spanning(np.stack([own[k] for k in np.nonzero(near & ~np.eye(len(own), dtype=bool))], axis=1))
    radius = (max_bits + 1) // 2
    found = simhash.links(own, own, np.full(len(own), radius), 64, max_bits)
    assert simhash.spanning(np.concatenate(list(found))).tolist() == every.tolist()


def test_one_row_of_each_group_stays(docs):
    kept = simhash.one_of_each_group(docs)
    assert kept.columns == docs.columns
    groups = {r.component for r in simhash.near_duplicates(docs).collect()}
    assert kept.count() == len(groups)
    assert simhash.one_of_each_group(docs.limit(0)).count() == 0


def test_a_seed_fits_wherever_words_changed():
    """All places of as many changed words as the similarity allows, in items of every length."""
    for size in range(decontaminate.LEAST_WORDS, decontaminate.WINDOW + 1):
        masks = decontaminate.MASKS + decontaminate.SHORT_MASKS * (size < decontaminate.WINDOW)
        changes = size - math.ceil(decontaminate.SIMILARITY * size - 1e-9)
        for changed in itertools.combinations(range(size), changes):
            assert any(all(at + k not in changed for k, used in enumerate(mask) if used == "1")
                       for mask in masks for at in range(size - len(mask) + 1)), (size, changed)


def test_short_items_are_found_with_a_changed_word(spark):
    items = [prose(3000 + size, size) for size in range(5, 12)]
    benchmark = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(items)], "item_id long, text string")
    around, rows = prose(8, 40), []
    for k, item in enumerate(items):
        for place in range(len(item)):
            rows.append((k, " ".join([*around, *item[:place], "other", *item[place + 1:], *around])))
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontaminate.overlaps(docs, benchmark).collect()}
    assert got == {(i, k) for i, (k, _) in enumerate(rows)}


def test_leaks_go_by_row(spark):
    item, clean = " ".join(prose(4000, 20)), " ".join(prose(9, 50))
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    rows = [(i, text, 0) for i in (None, 7) for text in (item, item, clean, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, found int")
    kept = decontaminate.without_benchmark(docs, benchmark).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(str(r) for r in rows if r[1] != item)


def test_changed_passages_are_found(spark):
    items = [prose(1000 + k, 30) for k in range(5)] + [prose(2000, 6), prose(2001, 3)]
    benchmark = spark.createDataFrame(
        [(k, " ".join(w)) for k, w in enumerate(items)] + [(90, None), (91, "")], "item_id long, text string")
    around = prose(5, 200)
    rows, want = [], set()
    for k, item in enumerate(items):
        altered = list(item)
        for place in (4, 15, 26)[:len(item) // 10]:
            altered[place] = "other"
        rows.append((k, ", ".join([*around, *altered, *around]).upper()))
        if len(item) >= 5:
            want.add((k, k))
    rows += [(100, " ".join(around)), (101, None), (102, ""), (103, " ".join(items[0][:4] + around)), (None, rows[1][1])]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, found long")
    got = {(r.doc_id, r.item_id) for r in decontaminate.overlaps(docs, benchmark).collect()}
    assert got == want | {(None, 1)}
    clean = decontaminate.without_benchmark(docs, benchmark)
    assert clean.columns == docs.columns
    assert sorted(r.doc_id for r in clean.collect()) == [6, 100, 101, 102, 103]
    assert decontaminate.overlaps(docs, benchmark.limit(0)).count() == 0
    assert decontaminate.overlaps(docs.limit(0), benchmark).count() == 0


def test_bit_tables_are_small_and_hold_every_seed(spark):
    texts = spark.createDataFrame([(1, " ".join(f"w{i}" for i in range(300)))], "doc_id long, text string")
    known = decontaminate.seeds(texts)
    tables = decontaminate._bit_tables(known)
    assert sum(table.nbytes for table in tables) <= 2 * (1 << 24) // 8
    found = {r.seed for r in decontaminate.seeds(texts, tables=tables).collect()}
    assert {r.seed for r in known.collect()} <= found
    other = spark.createDataFrame([(2, " ".join(f"x{i}" for i in range(300)))], "doc_id long, text string")
    assert decontaminate.seeds(other, tables=tables).isEmpty()
