"""Toxicity of whole texts, scored after disguised words are restored.

Disguises are taken as noise on a channel: digits and signs in place of
letters, letters repeated, letters set apart.  Each suspicious run of a text
becomes a lattice of the letters that may stand behind it, and a Viterbi
search finds the likeliest path under a trigram model of characters, counted
over all documents.

The restored text is scored by the beginnings of its words, since insults take
many endings.  Those that occur oftener in toxic than in clean documents are
the features of a logistic regression with a ridge, fitted on all labelled
documents.

Null and empty texts carry no evidence and get the lowest score.  Repeated
rows get a row each.  Labels that contradict each other are not learned from.
Without labels every score is next to 0.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.texts import LETTERS, LOWER, Hasher, data, slices, words
from starmart.session import broadcast_if_small, materialize

THRESHOLD = 0.3

PREFIX_BYTES = (4, 5, 6, 7, 8)
SLOT_BITS = 20
# A word beginning is a feature if it occurs in so many toxic documents, and so many times oftener than in clean ones.
MIN_TOXIC_DOCUMENTS = 3
MIN_RATIO = 2.0
RIDGE = 1.0
ITERATIONS = 100

# Letters that digits and signs stand for.
SUBSTITUTES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
               "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
SUBSTITUTE_COST = 0.5
REPEAT_COST = 4.0  # of leaving out a letter that repeats the one before
SIGN_COST = 4.0  # of leaving out a digit or sign that may be a letter
SPACED_LETTERS = 4  # single letters or signs in a row that may be a word set apart
SEPARATORS = 3  # characters between two of them, at most

_CLASSES = 28  # 0: no letter; 1 to 26: a to z; 27: another letter
_CLASS = np.zeros(256, dtype=np.int64)
_CLASS[97:123] = np.arange(1, 27)
_CLASS[128:] = 27
_FIRST_BYTE = (np.arange(256) & 0xC0) != 0x80  # of a character
_SIGNS = np.zeros(256, dtype=bool)
_SIGNS[[ord(c) for c in SUBSTITUTES]] = True


# ---------------------------------------------------------------- channel


def character_costs(docs: DataFrame) -> np.ndarray:
    """Negative log probabilities of a character class after two others, over all texts."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_CLASSES ** 3, dtype=np.int64)
        for _, column in slices(batches):
            text = data(column)[0]
            kind = _CLASS[LOWER[text[_FIRST_BYTE[text]]]]
            counts += np.bincount((kind[:-2] * _CLASSES + kind[1:-1]) * _CLASSES + kind[2:], minlength=len(counts))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(counts))), pa.array(counts)], ["trigram", "n"])

    counts = np.ones(_CLASSES ** 3)
    for row in docs.select("text").mapInArrow(of, "trigram long, n long").groupBy("trigram").sum("n").collect():
        counts[row[0]] += row[1]
    counts = counts.reshape(_CLASSES, _CLASSES, _CLASSES)
    return -np.log(counts / counts.sum(axis=2, keepdims=True))


def restore(disguised: str, costs: list) -> str:
    """The likeliest letters behind a lower-case run; ``costs`` is nested by the three character classes."""
    states: dict = {(0, 0): (0.0, None)}
    before = ""
    for character in disguised:
        options: list = [(letter, SUBSTITUTE_COST) for letter in SUBSTITUTES.get(character, "")]
        if character.isalpha():
            options = [(character, 0.0)] + [("", REPEAT_COST)] * (character == before)
        else:
            options.append(("", SIGN_COST if options else 0.0))
        before = character
        reached: dict = {}
        for (first, second), (cost, path) in states.items():
            for letter, price in options:
                total, key, way = cost + price, (first, second), path
                if letter:
                    kind = ord(letter) - 96 if "a" <= letter <= "z" else 27
                    total, key, way = total + costs[first][second][kind], (second, kind), (path, letter)
                if key not in reached or total < reached[key][0]:
                    reached[key] = (total, way)
        states = reached
    _, path = min(((cost + costs[a][b][0], path) for (a, b), (cost, path) in states.items()), key=lambda x: x[0])
    letters = []
    while path:
        path, letter = path
        letters.append(letter)
    return "".join(reversed(letters))


def disguises(text: np.ndarray, ends: np.ndarray, costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(starts, stops) of runs in lower-case text that may hide a word."""
    starts, stops = words(text, ends, LETTERS | _SIGNS)
    if not len(starts):
        return starts, stops
    # From here on, places count characters.
    at = np.flatnonzero(_FIRST_BYTE[text])
    begin, end = np.searchsorted(at, starts), np.searchsorted(at, stops)
    letter, kind = LETTERS[text[at]], _CLASS[text[at]]
    code, size = text[at].astype(np.uint32), np.diff(np.r_[at, len(text)])
    for k in range(1, 4):
        longer = np.flatnonzero(size > k)
        code[longer] = code[longer] << 8 | text[at[longer] + k]

    def total(flags: np.ndarray) -> np.ndarray:
        return np.r_[0, np.cumsum(flags)]

    letters, signs = total(letter), total(_SIGNS[text[at]])
    hidden = (letters[end] > letters[begin]) & (signs[end] > signs[begin])

    # Letters repeated: three in a row, or two of which the search would leave one out.
    first = np.zeros(len(at) + 1, dtype=bool)
    last = first.copy()
    first[begin] = last[end - 1] = True
    repeats = np.r_[False, letter[1:] & (code[1:] == code[:-1]) & ~first[1:-1]]
    second = np.flatnonzero(repeats)
    before = np.where(first[second - 1], 0, kind[second - 2])
    after = np.where(last[second], 0, kind[np.minimum(second + 1, len(at) - 1)])
    same = kind[second]
    odd = np.zeros(len(at), dtype=bool)
    odd[second] = repeats[second - 1] | (
        costs[before, same, same] + costs[same, same, after] > costs[before, same, after] + REPEAT_COST)
    odd = total(odd)
    hidden |= odd[end] > odd[begin]

    # Single letters and signs with short separators between them, at least SPACED_LETTERS in a row.
    single, doc = end - begin == 1, np.searchsorted(ends, starts, "right")
    follows = np.r_[False, single[1:] & single[:-1] & (begin[1:] - end[:-1] <= SEPARATORS) & (doc[1:] == doc[:-1])]
    head = np.flatnonzero(~follows)
    tail = np.r_[head[1:], len(follows)] - 1
    apart = (tail - head + 1 >= SPACED_LETTERS) & (letters[end[tail]] - letters[begin[head]] > 1)
    return np.r_[starts[hidden], starts[head[apart]]], np.r_[stops[hidden], stops[tail[apart]]]


def restored_words(column: pa.Array, costs: list) -> tuple[np.ndarray, np.ndarray]:
    """``slots`` (a row for each word beginning length and for the whole word) and the text each word is in.

    Words inside a disguise are replaced by what was restored; -1 stands for no slot.
    """
    text, ends = data(column)
    text = LOWER[text]
    begin, end = disguises(text, ends, np.array(costs))
    covered = np.zeros(len(text) + 1, dtype=np.int64)
    np.add.at(covered, begin, 1)
    np.add.at(covered, end, -1)
    covered = np.cumsum(covered) > 0
    starts, stops = words(text, ends, LETTERS)
    plain = ~covered[starts]
    parts = [(_slots(text, starts[plain], stops[plain]), np.searchsorted(ends, starts[plain], "right") - 1)]
    if len(begin):
        runs = [text[a:b].tobytes() for a, b in zip(begin, end)]
        behind = {run: restore(run.decode("utf-8", "ignore"), costs).encode() for run in set(runs)}
        found = pa.array([behind[run] for run in runs], pa.large_binary())
        letters, bounds = data(found)
        filled = np.flatnonzero(np.diff(bounds))
        parts.append((_slots(letters, bounds[filled], bounds[filled + 1]),
                      (np.searchsorted(ends, begin, "right") - 1)[filled]))
    return np.concatenate([p[0] for p in parts], axis=1), np.concatenate([p[1] for p in parts])


def _slots(text: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    hashed = Hasher(text)
    rows = []
    for size in (*PREFIX_BYTES, None):
        to = stops if size is None else np.minimum(starts + size, stops)
        slot = (hashed(starts, to) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        rows.append(slot if size is None else np.where(stops - starts > size, slot, -1))
    return np.stack(rows)


# ---------------------------------------------------------------- evidence


def evidence(column: pa.Array, costs: list, feature: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The features of each text as (text, feature, value); ``feature`` numbers the slots, -1 for none.

    Values grow with the logarithm of how often a feature occurs.
    """
    slots, doc = restored_words(column, costs)
    found = np.where(slots >= 0, feature[slots], -1)
    size = int(feature.max(initial=0)) + 1
    pair, times = np.unique((doc * size + found)[found >= 0], return_counts=True)
    return pair // size, pair % size, np.log2(1 + times)


def train(docs: DataFrame, labels: DataFrame, costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The feature number of every slot, and the weights of the features with the intercept.

    ``labels`` has ``doc_id`` and ``toxic``; all documents with a label are learned from.
    """
    agreed = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull()).groupBy("doc_id").agg(
        F.min("toxic").alias("toxic"), F.max("toxic").alias("_most")).where(F.col("toxic") == F.col("_most"))
    known = broadcast_if_small(materialize(agreed.select("doc_id", F.col("toxic").cast("long").alias("toxic"))))
    labelled = docs.select("doc_id", "text").join(known, "doc_id").select("toxic", "text")
    letters = docs.sparkSession.sparkContext.broadcast(costs.tolist())
    sizes = dict(map(tuple, labelled.groupBy("toxic").count().collect()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, 1 << SLOT_BITS), dtype=np.int64)
        for batch, column in slices(batches):
            slots, doc = restored_words(column, letters.value)
            pair = np.unique(((doc << SLOT_BITS) | slots)[slots >= 0])
            toxic = batch.column(0).to_numpy()[pair >> SLOT_BITS]
            np.add.at(totals, (toxic, pair & ((1 << SLOT_BITS) - 1)), 1)
        slot = np.flatnonzero(totals.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(slot), *(pa.array(t[slot]) for t in totals)],
                                         ["slot", "clean", "toxic"])

    ratio = F.col("toxic") * sizes.get(0, 0) >= MIN_RATIO * sizes.get(1, 0) * F.col("clean")
    useful = labelled.mapInArrow(count, "slot long, clean long, toxic long").groupBy("slot").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where(
        (F.col("toxic") >= MIN_TOXIC_DOCUMENTS) & ratio).select("slot").toPandas()["slot"].to_numpy(dtype=int)
    feature = np.full(1 << SLOT_BITS, -1, dtype=np.int32)
    feature[useful] = np.arange(len(useful))
    if not len(useful) or len(sizes) < 2:
        # Nothing tells documents apart, so all get the share of toxic ones.
        odds = math.log(sizes.get(1, 0) or 1e-4) - math.log(sizes.get(0, 0) or 1e-4) if sizes else -math.inf
        return feature, np.array([*np.zeros(len(useful)), odds])
    numbers = docs.sparkSession.sparkContext.broadcast(feature)
    size = len(useful)

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, column in slices(batches):
            doc, found, value = evidence(column, letters.value, numbers.value)
            bounds = pa.array(np.searchsorted(doc, np.arange(len(column) + 1)).astype(np.int32))
            vectors = pa.StructArray.from_arrays(
                [pa.array(np.zeros(len(column), dtype=np.int8)), pa.array(np.full(len(column), size, dtype=np.int32)),
                 pa.ListArray.from_arrays(bounds, pa.array(found.astype(np.int32))),
                 pa.ListArray.from_arrays(bounds, pa.array(value))], ["type", "size", "indices", "values"])
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.float64()), vectors], ["label", "features"])

    schema = T.StructType([T.StructField("label", T.DoubleType()), T.StructField("features", VectorUDT())])
    # Every iteration reads the features, so they are stored; they are much shorter than the texts.
    rows = materialize(labelled.mapInArrow(entries, schema))
    model = LogisticRegression(regParam=RIDGE / sum(sizes.values()), standardization=False, maxIter=ITERATIONS).fit(rows)
    return feature, np.append(model.coefficients.toArray(), model.intercept)


def score(docs: DataFrame, costs: np.ndarray, feature: np.ndarray, weights: np.ndarray,
          *keep: str | Column) -> DataFrame:
    """``score`` of every row of ``docs``, beside the columns to ``keep``."""
    model = docs.sparkSession.sparkContext.broadcast((costs.tolist(), feature, weights))

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, numbers, fitted = model.value
        for batch, column in slices(batches, "_text"):
            doc, found, value = evidence(column, letters, numbers)
            total = np.bincount(doc, value * fitted[found], len(column)) + fitted[-1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(1 / (1 + np.exp(-np.clip(total, -700, 700))))],
                [*batch.schema.names[:-1], "score"])

    rows = docs.select(*keep, F.col("text").alias("_text"))
    schema = rows.drop("_text").withColumn("score", F.lit(0.0)).schema
    return rows.mapInArrow(of, schema)


def _held_out(doc_id: str) -> Column:
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(4)) == 2, F.lit(False))


def scored(docs: DataFrame, labels: DataFrame, *keep: str | Column) -> DataFrame:
    """``score`` beside ``keep``, from a model trained on ``labels`` that are not held out."""
    costs = character_costs(docs)
    return score(docs, costs, *train(docs, labels.where(~_held_out("doc_id")), costs), *keep)


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without those that score ``threshold`` or more; all columns stay as they are."""
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    return scored(docs, labels, row).where(F.col("score") < threshold).select("row.*")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that are not held out."""
    docs, labels = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "labels"))
    return scored(docs, labels, "doc_id").select(
        "doc_id", _held_out("doc_id").alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
