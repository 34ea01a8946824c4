"""Language of whole texts by a string kernel over n-gram presence.

A text is cut into windows.  The kernel of two windows is the number of byte
n-grams of two lengths (a blended spectrum) that occur in both, over the
geometric mean of how many each has.  A bounded sample of windows from
labelled documents serves as landmarks and training rows: ridge regression on
the Nyström features fits one decision value for each language.

The kernel with all landmarks is a matrix product, and so are the decision
values; both are multiplied out once, so a batch of windows is scored by one
product with a small matrix.  A document's value is the mean over its windows,
which covers long texts whole in bounded memory.

A text that is null or has no letters is ``und`` with score 0.  Without any
labelled row every document is ``und``.  Repeated rows get a row each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.texts import LOWER, data, parts, slices
from starmart.session import broadcast_if_small, materialize

GRAM_LENGTHS = (2, 3)
GRAM_BITS = 13
WINDOW_BYTES = 1024

# The sample behind the model: documents for each language; windows in all, shared out equally, but
# for each language at least a few; landmarks in all.
SAMPLE_DOCUMENTS = 600
SAMPLE_WINDOWS = 4000
LEAST_WINDOWS = 20
LANDMARKS = 500
RIDGE = 1e-3

UNKNOWN = "und"


def windows(text: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Presence of n-grams in every window of some texts (0 or 1), and the text that each belongs to."""
    lengths = np.diff(ends)
    counts = -(-lengths // WINDOW_BYTES)
    doc = np.repeat(np.arange(len(lengths)), counts)
    first = np.cumsum(counts) - counts
    of_byte = np.repeat(np.arange(len(lengths)), lengths)
    row = first[of_byte] + (np.arange(len(text)) - ends[of_byte]) // WINDOW_BYTES
    present = np.zeros((len(doc), 1 << GRAM_BITS), dtype=np.float32)
    folded = LOWER[text].astype(np.uint32)
    for n in GRAM_LENGTHS:
        size = max(0, len(text) - n + 1)
        gram = np.full(size, n, dtype=np.uint32)
        for k in range(n):
            gram = gram * np.uint32(2654435761) + folded[k:k + size]
        whole = of_byte[:size] == of_byte[n - 1:]
        present[row[:size][whole], ((gram * np.uint32(2246822519)) >> np.uint32(32 - GRAM_BITS))[whole]] = 1
    return present, doc


def _unit(present: np.ndarray) -> np.ndarray:
    """Rows scaled so that the product of two is their kernel."""
    return present / np.sqrt(np.maximum(present.sum(axis=1, keepdims=True), 1))


def fit(present: np.ndarray, language: np.ndarray, names: list[str]) -> np.ndarray:
    """One column of weights over n-grams for each language, by ridge regression on Nyström features.

    The first rows are the landmarks.  Languages weigh the same, however many windows they have.
    """
    rows = _unit(present)
    landmarks = rows[:LANDMARKS]
    kernel = (rows @ landmarks.T).astype(np.float64)
    among = (landmarks @ landmarks.T).astype(np.float64)
    own = language[:, None] == np.array(names)
    weight = (own / own.sum(axis=0)).sum(axis=1) * len(rows) / len(names)
    weighed = (kernel * weight[:, None]).T
    left = weighed @ kernel + RIDGE * len(rows) * (among + 1e-6 * np.eye(len(among)))
    return (landmarks.T @ np.linalg.solve(left, weighed @ np.where(own, 1.0, -1.0))).astype(np.float32)


def train(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and weights from ``labelled(doc_id, text, lang)``, of which a bounded sample is read whole."""
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = materialize(known.groupBy("lang").count().withColumnRenamed("lang", "name"))
    chance = F.pmod(F.xxhash64("doc_id", "lang"), F.lit(1_000_000)) / 1_000_000.0
    sample = known.join(broadcast_if_small(sizes), F.col("lang") == F.col("name")).where(chance < SAMPLE_DOCUMENTS / F.col("count"))

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, column in slices(batches):
            for text, ends in parts(*data(column)):
                present, doc = windows(text, ends)
                packed = [row.tobytes() for row in np.packbits(present.astype(bool), axis=1)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(doc)), pa.array(packed, pa.binary())], ["lang", "grams"])

    share = max(LEAST_WINDOWS, SAMPLE_WINDOWS // max(1, sizes.count()))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("grams")))
    found = (sample.select("lang", "text").mapInArrow(of, "lang string, grams binary").withColumn("place", place)
             .where(F.col("place") <= share).orderBy("place", "lang").collect())
    names = sorted({row.lang for row in found})
    present = np.unpackbits(np.frombuffer(b"".join(bytes(row.grams) for row in found), np.uint8))
    present = present.reshape(len(found), 1 << GRAM_BITS).astype(np.float32)
    weights = fit(present, np.array([row.lang for row in found]), names) if found else np.zeros((1 << GRAM_BITS, 0))
    return names, weights


def predict(docs: DataFrame, names: list[str], weights: np.ndarray) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every row of ``docs(doc_id, text)``."""
    model = docs.sparkSession.sparkContext.broadcast((np.array([*names, UNKNOWN]), weights))

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, columns = model.value
        for batch, texts in slices(batches):
            sums, counts = np.zeros((len(texts), columns.shape[1])), np.zeros(len(texts))
            for text, ends in parts(*data(texts)):
                present, doc = windows(text, ends)
                values = _unit(present) @ columns
                sums += np.stack([np.bincount(doc, column, len(texts)) for column in values.T], axis=1)
                counts += np.bincount(doc, minlength=len(texts))
            means = sums / np.maximum(counts, 1)[:, None]
            lettered = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            best = np.where(lettered, means.argmax(axis=1), len(known) - 1)
            score = np.where(lettered, np.clip((1 + means.max(axis=1)) / 2, 0, 1), 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(known[best].tolist(), pa.string()), pa.array(score)],
                ["doc_id", "lang_pred", "score"])

    lettered: Column = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if not names:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return docs.select("doc_id", lettered.alias("lettered"), "text").mapInArrow(
        of, "doc_id long, lang_pred string, score double")


def document_language(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from those that are not held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0, F.lit(False))
    names, weights = train(docs.where(~held_out))
    return predict(docs, names, weights).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
