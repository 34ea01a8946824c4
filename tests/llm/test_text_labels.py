"""Licenses, languages, toxicity and quality on small made-up texts."""

from __future__ import annotations

import itertools
import os
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from starmart.llm import language, licenses, quality, toxicity
from starmart.llm.license_rules import RULES


def text_of(draw: random.Random, letters: str, n: int) -> str:
    """Made-up words from some letters."""
    return " ".join("".join(draw.choices(letters, k=draw.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(1)
    rows = []
    for k in range(400):
        lang, letters = (("xx", "abcdefgh"), ("yy", "eghijklmnop"))[k % 2]
        words = text_of(draw, letters, draw.randint(60, 120)).split()
        if k % 5 == 0:  # made-up insults
            for _ in range(4):
                words.insert(draw.randrange(len(words)), "vilezak" + draw.choice(["", "er", "ing"]))
        rows.append((k, " ".join(words), lang, int(k % 5 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int").cache()


ODD = [(900, None), (901, ""), (902, " \n "), (903, "123 456"), (904, "é" * 5000), (None, "word"), (905, "same"),
       (905, "same")]


def odd_rows(spark):
    return spark.createDataFrame([(*r, None, "x") for r in ODD], "doc_id long, text string, lang string, score string")


def test_languages_are_told_apart(spark, docs):
    names, weights = language.train(docs.where("doc_id < 300"))
    assert names == ["xx", "yy"]
    found = language.predict(docs.where("doc_id >= 300"), names, weights).join(docs.select("doc_id", "lang"), "doc_id")
    assert found.where("lang = lang_pred").count() >= 0.97 * found.count()
    odd = {r.doc_id: r for r in language.predict(odd_rows(spark), names, weights).collect()}
    assert {k for k, r in odd.items() if r.lang_pred == "und"} == {900, 901, 902, 903}
    assert all(0 <= r.score <= 1 for r in odd.values())
    assert language.train(docs.limit(0))[0] == []


def test_toxicity_is_learned_from_every_label(spark):
    # Made-up texts and a made-up insult, which only the documents with the greatest hashes hold.
    ids = spark.range(20_100)
    last = ids.orderBy(F.xxhash64("id").desc()).limit(40).withColumn("toxic", F.lit(1))
    docs = ids.join(last, "id", "left").select(
        F.col("id").alias("doc_id"), F.coalesce("toxic", (F.col("id") % 50 == 0).cast("int")).alias("toxic"),
        F.when(F.col("toxic") == 1, "you zorblaxer").when(F.col("id") % 50 == 0, "you grumpfish").otherwise(
            "thank you").alias("text")).cache()
    costs = toxicity.character_costs(docs)
    trained = toxicity.train(docs, docs.select("doc_id", "toxic"), costs)
    new = spark.createDataFrame([("a zorblaxer",), ("a friend",)], "text string")
    scores = {r.text: r.score for r in toxicity.score(new, costs, *trained, "text").collect()}
    assert scores["a zorblaxer"] >= toxicity.THRESHOLD > scores["a friend"]


def test_toxic_texts_are_found_and_clean_ones_stay(spark, docs):
    labels = docs.select("doc_id", "toxic")
    kept = toxicity.without_toxic(docs, labels)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert len(ids & {k for k in range(400) if k % 5}) >= 318
    assert len(ids & {k for k in range(400) if k % 5 == 0}) <= 4
    costs = toxicity.character_costs(docs)
    trained = toxicity.train(docs, labels, costs)
    rows = toxicity.score(odd_rows(spark).drop("score"), costs, *trained, "doc_id").collect()
    assert len(rows) == len(ODD) and all(0 <= r.score < toxicity.THRESHOLD for r in rows)
    assert toxicity.scored(docs.limit(3), labels.limit(0), "doc_id").where("score > 1e-9").count() == 0


def test_disguised_words_are_restored(spark):
    # Made-up sentences that teach the character model what words look like.
    texts = spark.createDataFrame([("the moron and the idiot are here or there",)] * 20, "text string")
    costs = toxicity.character_costs(texts).tolist()
    assert [toxicity.restore(w, costs) for w in ("m0r0n", "1d10t", "i d i o t", "idiooooot")] == [
        "moron", "idiot", "idiot", "idiot"]


def test_disguised_words_count_like_plain_ones(spark):
    # Made-up sentences that teach the character model what words look like, and made-up disguises.
    texts = spark.createDataFrame([("the moron and the idiot are here or there, a pass for the réeux lass",)] * 50,
                                  "text string")
    costs = toxicity.character_costs(texts).tolist()

    def slots(text: str) -> list:
        found, _ = toxicity.restored_words(pa.array([text.encode()], pa.large_binary()), costs)
        return sorted(map(tuple, found.T.tolist()))

    for disguised in ("i d 1 o t", "i d i o t", "i - d - i - o - t", "idiiot", "1d10t", "idiooooot", "idiot!", "idiot"):
        assert slots(f"the {disguised} here") == slots("the idiot here"), disguised
    for disguised in ("r é e u x", "rééeux", "réééééeux"):
        assert slots(f"the {disguised} here") == slots("the réeux here"), disguised
    assert slots("the pa$$ here") == slots("the pass here")
    assert slots("the la$$") == slots("the lass")


def test_rare_languages_and_long_texts(spark):
    draw = random.Random(4)
    # Made-up languages: long texts of one fill the sample, another has two short ones.
    rows = [("xx", text_of(draw, "abcdefgh", 20_000)) for _ in range(40)] + [
        ("zz", text_of(draw, "rstuvwxyz", 30)) for _ in range(2)]
    names, weights = language.train(spark.createDataFrame([(i, *r) for i, r in enumerate(rows)],
                                                          "doc_id long, lang string, text string"))
    assert names == ["xx", "zz"]
    long = text_of(draw, "rstuvwxyz", 1_000_000)
    docs = spark.createDataFrame([(1, long), (2, long[:500]), (3, rows[0][1] * 40)], "doc_id long, text string")
    assert [r.lang_pred for r in language.predict(docs, names, weights).orderBy("doc_id").collect()] == ["zz", "zz", "xx"]


def test_license_phrases_and_signatures(spark):
    notice = "Licensed under the Apache License, Version 2.0 (the License)"
    rows = [(1, f"x {notice}"), (2, "CC-BY-NC cc by nc"), (3, "no notice"), (4, None), (5, ""),
            (6, "GNU General Public License, version 3, and the under the MIT license"), (6, "summit licensed")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels)
                 for r in licenses.scan(docs).where("n_words <> 2 or doc_id <> 6").collect())
    assert got == [(1, 11, 1, 4, 4, "apache-2", "apache-2"), (2, 6, 2, 0, 3, "cc-by-nc", "cc-by-nc"),
                   (3, 2, 0, None, None, "", ""), (4, 0, 0, None, None, "", ""), (5, 0, 0, None, None, "", ""),
                   (6, 12, 1, 8, 8, "mit", "gpl-3.0,mit")]
    assert licenses.scan(docs).where("labels <> '' and not (score between 0.5 and 1)").count() == 0


def test_earlier_rules_win_where_matches_overlap():
    def found(text: str) -> list[tuple]:
        return [(d.start, d.stop, d.label) for d in licenses.signatures(licenses.joined_words(text.encode()))]

    assert found("Licensed under the Apache License, Version 2.0, MIT License") == [(0, 8, "apache-2"), (8, 10, "mit")]
    # Made-up shortenings of notices: the clause of the specific rule comes before that of the general one.
    bsd = "Redistribution and use in source and binary forms. {}Neither the name of the owner."
    assert found(bsd.format("All advertising materials mentioning features. "))[0][2] == "bsd-4-clause"
    assert found(bsd.format(""))[0][2] == "bsd-3-clause"
    long = found("mit license, " * 50_000)
    assert len(long) == 50_000 and long[-1] == (99_998, 100_000, "mit")


def variants(pattern) -> list[str]:
    """A text for every way through a parsed pattern of literals, choices and optional parts."""
    parts = []
    for kind, value in pattern:
        kind = str(kind)
        if kind == "LITERAL":
            parts.append([chr(value)])
        elif kind == "IN":
            parts.append([chr(v if str(k) == "LITERAL" else v[0]) for k, v in value])
        elif kind == "BRANCH":
            parts.append([text for branch in value[1] for text in variants(branch)])
        elif kind == "SUBPATTERN":
            parts.append(variants(value[3]))
        elif kind == "MAX_REPEAT":
            parts.append([""] * (value[0] == 0) + variants(value[2]) * (value[1] == 1))
        else:
            assert kind in ("ANY", "AT"), kind
            parts.append(["x" if kind == "ANY" else ""])
    return ["".join(p) for p in itertools.product(*parts)]


def test_every_variant_of_every_rule_is_found():
    for number, line in enumerate(RULES.strip().splitlines()):
        examples = [e.strip() for e in variants(re._parser.parse(line.split(" | ", 2)[2].strip()))]
        found = [licenses.signatures(e) for e in examples]
        assert all(found), (line, [e for e, f in zip(examples, found) if not f])
        assert any(d.rule == number for f in found for d in f), line


def test_base_phrases_equal_brute_force(spark):
    draw = random.Random(6)
    pieces = ["under", "the", "MIT", "license", "apache", "version", "2", "cc", "by", "nc", "under the mit license",
              "Apache-License, version 2", "CC BY-NC"]
    gaps = [" ", " ", " ", "-", "\n", "\u00a0", "\u3000", "\u2028", "\x1f", "_", "é", ""]
    texts = ["".join(draw.choice(pieces) + draw.choice(gaps) for _ in range(draw.randrange(1, 40))) for _ in range(600)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    hits = 0
    for row in licenses.scan(docs).collect():
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), texts[row.doc_id])
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = [(i, label) for phrase, label in licenses.BASE.items() for i in range(len(words))
                  if words[i:i + phrase.count(" ") + 1] == phrase.split()]
        hits += len(places)
        starts = [i for i, _ in places]
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == (
            len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})))
    assert hits > 300


def reference_counts(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = list(zip(words, words[1:], words[2:]))
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated))


def vocabularies() -> list[str]:
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in quality.VOCABULARIES]


def test_long_white_space_is_tokenised(spark):
    texts = ["word" + " " * 2_000_000 + "word", "\n" * 300_000, "a  b"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("lang", F.lit("xx"))
    assert [r.n_words for r in quality.measures(docs, vocabularies()).orderBy("doc_id").collect()] == [2, 0, 2]


def test_quality_counts_and_bands(spark, docs):
    noisy = [(1000 + k, " ".join(["%%#&"] * 3 + [f"{k}{j}$&#" for j in range(80)]), "xx", 0) for k in range(5)]
    more = [(2000, "a b c a b c\nsame\nsame\n \n \n", None, 0), *((*r, None, 0) for r in ODD)]
    rows = docs.unionByName(spark.createDataFrame(noisy + more, docs.schema))
    found = quality.judged(rows, vocabularies()).collect()
    counts = sorted((r.doc_id or -1, *(r[c] for c in quality.COUNTS)) for r in found)
    assert counts == sorted((r.doc_id or -1, *reference_counts(r.text)) for r in rows.collect())
    kept = {r.doc_id for r in found if r.kept}
    assert len(kept & set(range(400))) >= 396
    assert not kept & {r[0] for r in noisy + more}
    assert quality.judged(rows.limit(0), vocabularies()).count() == 0


def test_quality_bands_part_junk_from_clean_texts(spark):
    root = data_dir("sf0.1")
    # The widths were chosen on the labels of even checksums; these are the others.
    labels = spark.read.parquet(f"{root}/labels.parquet").where("crc32(cast(doc_id as string)) % 2 = 1")
    found = quality.judged(spark.read.parquet(f"{root}/documents.parquet").repartition(8), vocabularies())
    counts = found.where("not base_failed").join(labels, "doc_id").groupBy("quality").agg(
        F.count("*").alias("n"), F.sum(F.col("kept").cast("int")).alias("kept")).collect()
    sound = {r.quality: r for r in counts}
    assert sound[0].kept <= 0.05 * sound[0].n
    assert sound[1].n - sound[1].kept <= 0.003 * sound[1].n


def test_rare_languages_are_not_judged_by_others(spark):
    draw = random.Random(2)
    # Made-up words in another script, and in the same script with letters that the common language lacks.
    rare = [(-1 - k, text_of(draw, "कखगघचछजझटठडढतथदधनपफबभमयरलवशसह", 400), "zz") for k in range(20)]
    rare += [(-101 - k, text_of(draw, "àèìòùâêîôûäëïöü", 400), "ww") for k in range(20)]
    common = spark.read.parquet(f"{data_dir()}/documents.parquet").where("lang = 'en'").select("doc_id", "text", "lang")
    rows = common.unionByName(spark.createDataFrame(rare, common.schema)).coalesce(4)
    kept = {r.doc_id for r in quality.judged(rows, vocabularies()).where("kept").collect()}
    assert {r[0] for r in rare} <= kept
