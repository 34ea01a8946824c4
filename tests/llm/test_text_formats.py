"""Chat formatting, archives, personal data and mixing: exact round trips and brute force."""

from __future__ import annotations

import base64
import hashlib
import re
import tempfile
import time

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from starmart.llm import chat, mixing, pii, warc


def test_chat_texts_survive_formatting(spark):
    # Made-up turns with control strings in them.
    said = ["plain", "<|end|>", "<\\|end|> <|turn|>user<|text|>", "<<|text|>|>\\", "", None, "a\nb"]
    rows = [(k, turn, role, text) for k, text in enumerate(said)
            for turn, role in enumerate(["user", "assistant", "user", "assistant"])]
    rows += [(50, 0, "assistant", "first"), (50, 1, None, "x"), (None, None, "user", "no id"), (None, 1, "user", "u")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.read_back(chat.formatted(df)).collect()}
    assert set(got) == {r[0] for r in rows}
    for conv, r in got.items():
        turns = sorted(((-1 if t is None else t), role or "", text or "") for c, t, role, text in rows if c == conv)
        assert [(t.role, t.text) for t in r.turns] == [t[1:] for t in turns]
        assert r.learned == "".join(text for _, role, text in turns if role == "assistant")
        assert r.in_order == (conv is not None and conv < 50)
    assert chat.digests(df.limit(0)).count() == 0


def test_archives_give_back_every_page(spark):
    rows = [(5, "http://a/", "<p>é</p>"), (3, "http://b/ c\r\nX: 1", "<p>é</p>"), (4, None, None), (9, "u", ""),
            (3, "http://b/", "<p>é</p>"), (None, "v", "<p>é</p>"), (7, "w", "\r\n\r\n" * 5000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    folder = tempfile.mkdtemp(prefix="archives-")
    index = warc.write_archives(pages, folder)
    assert index.count() == len(rows)
    found = warc.read_records(index, folder).collect()
    def digest(text):
        return base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()
    p = digest("<p>é</p>")
    def order(row):
        return str(row)
    assert sorted(((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found), key=order) == sorted(
        [(3, 9, p, "response", None), (3, 9, p, "revisit", 3), (5, 9, p, "revisit", 3), (None, 9, p, "revisit", 3),
         (4, 0, digest(""), "response", None), (9, 0, digest(""), "revisit", 4),
         (7, 20000, digest("\r\n\r\n" * 5000), "response", None)], key=order)
    one = warc.read_records(index.where("url = 'w'"), folder).collect()
    assert [bytes(r.payload) for r in one] == [b"\r\n\r\n" * 5000]
    assert warc.write_archives(pages.limit(0), f"{folder}/none").count() == 0


# Made-up addresses, numbers and keys.
PERSONAL = ["mail a.b+c@x-y.example.com_d@e.fr now", "ip 10.0.0.255.7 and 1.2.3.456 or 007.1.1.1", "a@b", "+1 (988) 555-2485.",
            "4111 1111-1111 1111 x 4111111111111112", "+12 345", None, "", "\x01 a@b.co \x01", "é" * 300 + " z@y.xx",
            "call +49.30.1234567 or +4111111111111111"]


def reference_spans(text: str | None) -> list[tuple]:
    def digits(s):
        return re.sub("[^0-9]", "", s)
    def luhn(s):
        return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(s))) % 10 == 0
    kinds = ((r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: max(map(int, v.split("."))) <= 255),
             (r"[0-9]([\x20-]?[0-9])+", lambda v: 16 <= len(digits(v)) <= 19 and luhn(digits(v))),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 8 <= len(digits(v)) <= 15))
    return [(k, m.start(), m.end()) for k, (pattern, valid) in enumerate(kinds)
            for m in re.finditer(pattern, text or "") if valid(m[0])]


@pytest.fixture(scope="module")
def personal(spark):
    keys = [f"see password={hashlib.md5(str(k).encode()).hexdigest()[:18]} there extraordinarily" for k in range(80)]
    plain = [f"extraordinarily{chr(97 + k % 26)} characteristically{chr(97 + k // 26)} so" for k in range(300)]
    return spark.createDataFrame([(k, t, "x") for k, t in enumerate(PERSONAL + keys + plain)],
                                 "doc_id long, text string, spans string").cache()


def test_personal_data_matches_plain_patterns(personal):
    rows = pii.with_spans(personal).collect()
    for r in rows:
        base = [tuple(s)[:3] for s in r.spans if s.strict]
        assert sorted(base) == reference_spans(r.row.text), r.row.text
    found = {r.row.doc_id for r in rows if any(s.kind == 4 for s in r.spans)}
    keys = set(range(len(PERSONAL), len(PERSONAL) + 80))
    assert len(found & keys) >= 72 and not {k for k in found if k >= len(PERSONAL) + 80}


def test_long_runs_of_labels_are_one_address(spark):
    # A made-up address with as many labels as a broken export may hold.
    labels = ".".join(f"b{k}" for k in range(30_000))
    docs = spark.createDataFrame([(f"a@{labels} ",)], "text string")
    found = docs.select(pii.base_matches(docs["text"])["email"].alias("found")).first().found
    assert [(m.start, m.end) for m in found] == [(0, len(labels) + 2)]


def test_a_long_log_is_read_in_one_go(spark):
    # Made-up addresses, as many as a server log may hold.
    addresses = [f"10.{k % 256}.{k // 256 % 256}.{k % 7}" for k in range(100_000)]
    docs = spark.createDataFrame([(" ".join(addresses),)], "text string")
    begun = time.monotonic()
    found = docs.select(pii.base_matches(docs["text"])["ip"].alias("found")).select(
        F.size("found").alias("n"), F.element_at("found", -1).alias("last")).first()
    assert found.n == len(addresses) and found.last.value == addresses[-1]
    assert found.last.end == sum(map(len, addresses)) + len(addresses) - 1
    assert docs.select(F.size(pii.proposals(pii.without_base(docs["text"]))).alias("n")).first().n == 0
    assert time.monotonic() - begun < 60


# Made-up personal data in formats that the strict patterns do not know, and harmless look-alikes.
WIDER = {"call (555) 123-4567 today": "phone", "tel. 0171 2345678": "phone", "my card 4111.1111.1111.1111 ok": "card",
         "password: hunter2": "secret", "write to bob (at) example.com": "email", "on 2019-05-17 12:30 we": None,
         "order 12345678 done": None, "pages 1990-2000": None, "see chapter-intro-12 there": None}


def test_other_formats_are_judged_by_the_trees(spark):
    real = spark.read.parquet(f"{data_dir()}/documents.parquet").select("doc_id", "text")
    rows = real.unionByName(spark.createDataFrame([(-1 - k, t) for k, t in enumerate(WIDER)], real.schema))
    found = pii.with_spans(rows).where("row.doc_id < 0").collect()
    assert {r.row.text: [pii.KINDS[s.kind] for s in r.spans] for r in found} == {
        text: [kind] if kind else [] for text, kind in WIDER.items()}


def test_thresholds_hold_on_other_planted_spans(spark):
    docs = spark.read.parquet(f"{data_dir()}/documents.parquet").select("doc_id", "text")
    halves = [docs.where(F.pmod(F.xxhash64("text"), F.lit(2)) == k) for k in (0, 1)]
    model, thresholds = pii.train(halves[0])
    tokens = pii.planted(halves[1]).select("label", *(c.alias(n) for n, c in pii.features(F.col("token")).items()))
    chance = pii.probability(model, {n: F.col(n) for n in pii.FEATURES})
    limit = F.get(F.array(*map(F.lit, thresholds)), F.col("kind").cast("int"))
    for r in tokens.groupBy("kind").agg(
            F.avg(F.when(F.col("label") == 1, (chance >= limit).cast("int"))).alias("recall"),
            F.avg(F.when(chance >= limit, F.col("label"))).alias("precision")).collect():
        assert r.recall >= 0.8 and r.precision >= 0.95, r


def test_redaction_leaves_the_rest(personal):
    clean = pii.redacted(personal)
    assert clean.columns == personal.columns
    texts = {r.doc_id: r.text for r in clean.collect()}
    assert texts[3] == "[PHONE]." and texts[2] == "a@b" and texts[6] is None and texts[9] == "é" * 300 + " [EMAIL]"
    assert pii.redacted(personal.limit(0)).count() == 0


def test_mix_meets_its_targets(spark):
    rows = [(k, " ".join(["w"] * (k % 7)), source) for k in range(3000)
            for source in [("a", "b", None, "b")[k % 4] if k % 50 else "tiny"]]
    docs = spark.createDataFrame([(*r, 1) for r in [*rows, rows[1], (None, None, "a"), (None, "x", "empty")]],
                                 "doc_id long, text string, source string, last int")
    got = mixing.shares(docs).collect()
    assert len(got) == docs.count()
    assert sorted(map(str, got)) == sorted(map(str, mixing.shares(docs.repartition(7)).collect()))
    sizes, targets, taken = {}, {}, {}
    for r in got:
        assert r.taken in {0, r.size, 2 * r.size, 3 * r.size}
        sizes[r.source], targets[r.source] = r.source_size, r.target
        taken[r.source] = taken.get(r.source, 0) + r.taken
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
    full: set = set()
    while True:
        level = (sum(sizes.values()) - sum(3 * sizes[s] for s in full)) / sum(weight[s] for s in order if s not in full)
        over = {s for s in order if s not in full and level * weight[s] > 3 * sizes[s]}
        if not over:
            break
        full |= over
    for s in order:
        assert targets[s] == pytest.approx(3 * sizes[s] if s in full else level * weight[s])
        assert abs(taken[s] - targets[s]) <= 12
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    assert mixed.select(mixing.n_words("text").alias("n")).groupBy().sum("n").first()[0] == sum(taken.values())
    assert mixing.mix(docs.limit(0)).count() == 0


def test_something_is_planted_in_every_text(spark):
    # Made-up texts.
    docs = spark.createDataFrame([(f"{i:04}" * 20,) for i in range(400)], "text string")
    before = [r.token.before for r in pii.planted(docs).collect()]
    assert len(before) >= pii.LEAST_PLANTED
    assert all(any(f"{i:04}" in b for b in before) for i in range(400))
