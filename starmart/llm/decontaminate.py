"""Benchmark items found in training documents by spaced seeds.

A spaced seed is a fixed mask over consecutive words: it hashes five of them
and ignores the rest, so a hit survives a changed word at an ignored place.
Items shorter than a window are sown with seeds of four words too, as fewer of theirs are left
when one changes.  Seeds of the documents are joined with seeds of the benchmark; around each hit
the two word sequences are laid side by side, and the hit counts if some
stretch of ``window`` words agrees in at least ``similarity`` of them.  An item
shorter than that is compared as a whole.

Only seeds that may occur in the benchmark leave the scan of the documents.
That is decided by two bit tables of a fixed size, whatever the benchmark's
size; a fuller table lets more seeds through to the join, never fewer.

Words are runs of letters and digits, compared without regard to ASCII case.
Null texts count as empty.  Items with fewer than five words cannot be told
from chance and match nothing.  Repeated documents or items give one row for
each pair of ids.  Rows without an id match under a null id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.texts import ALPHANUMERIC, LOWER, Hasher, data, mix, slices, words
from starmart.session import broadcast_if_small, materialize

# Five words are compared (1), up to two between them are ignored (0).  With two changed words among
# twelve at any places, at least one of these still fits.
MASKS = ("11111", "101111", "1110011")
# The same for shorter items, from five words on, with as many changed as the similarity allows.
SHORT_MASKS = ("1111", "10111", "11011", "11101")
LEAST_WORDS = 5
WINDOW = 12
SIMILARITY = 0.8

_TABLE_BITS = 24
_PAGE_BITS = 15  # bits in one page of Spark's bitmap functions
_SEEDS = "doc_id long, seed long, around array<int>"


def _seed_hashes(hashes: np.ndarray, mask: str) -> np.ndarray:
    """The masked hash of the words from each place on, for all places where the mask fits."""
    count = max(0, len(hashes) - len(mask) + 1)
    total = np.full(count, np.uint64(int(mask, 2)))
    for at, used in enumerate(mask):
        if used == "1":
            total = (total + hashes[at:at + count]) * np.uint64(0x9E3779B97F4A7C15 + 2 * at)
    return mix(total)


def seeds(texts: DataFrame, window: int = WINDOW, tables: list[np.ndarray] | None = None) -> DataFrame:
    """``doc_id``, ``seed`` and the words ``around`` each seed of ``texts(doc_id, text)``.

    ``around`` has a hash for every word from ``window`` words before the
    seed's first to ``window`` words after it; 0 stands for no word.  With
    ``tables``, only seeds that both tables hold are returned.
    """
    held = texts.sparkSession.sparkContext.broadcast(tables) if tables else None

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, column in slices(batches):
            text, ends = data(column)
            text = LOWER[text]
            starts, stops = words(text, ends, ALPHANUMERIC)
            hashes = Hasher(text)(starts, stops)
            doc = np.searchsorted(ends, starts, "right") - 1
            length = np.bincount(doc, minlength=1)[doc]
            places, found = [], []
            for mask in (*MASKS, *SHORT_MASKS):
                seed = _seed_hashes(hashes, mask)
                fits = doc[:len(seed)] == doc[len(doc) - len(seed):]
                if mask in SHORT_MASKS and not held:
                    fits &= (length[:len(seed)] >= LEAST_WORDS) & (length[:len(seed)] < window)
                if held:
                    for k, table in enumerate(held.value):
                        slot = _slot(seed[fits], k)
                        fits[fits] = (table[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1
                place = np.flatnonzero(fits)
                places.append(place)
                found.append(seed[place])
            place, seed = np.concatenate(places), np.concatenate(found)
            short = (hashes >> np.uint64(33)).astype(np.int32) | 1
            ids = batch.column(0).take(pa.array(doc[place]))
            for at in range(0, len(place), 20_000):
                here = place[at:at + 20_000]
                near = here[:, None] + np.arange(-window, window + 1)
                inside = np.clip(near, 0, len(doc) - 1)
                around = np.where((near == inside) & (doc[inside] == doc[here][:, None]), short[inside], 0)
                lists = pa.ListArray.from_arrays(
                    np.arange(len(here) + 1, dtype=np.int32) * (2 * window + 1), around.ravel().astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(at, len(here)), pa.array(seed[at:at + 20_000].view(np.int64)), lists],
                    ["doc_id", "seed", "around"])

    return texts.select("doc_id", "text").mapInArrow(of, _SEEDS)


def _slot(seed: np.ndarray, table: int) -> np.ndarray:
    return (seed >> np.uint64(_TABLE_BITS * table)) & np.uint64((1 << _TABLE_BITS) - 1)


def _bit_tables(known: DataFrame) -> list[np.ndarray]:
    """Two tables of 2**24 bits that mark the seeds of ``known``, lowest bit of a byte first; built as pages of 4 kB."""
    tables = []
    for k in range(2):
        slot: Column = F.shiftright("seed", _TABLE_BITS * k).bitwiseAND(F.lit((1 << _TABLE_BITS) - 1))
        pages = known.select(slot.alias("slot")).groupBy(F.shiftright("slot", _PAGE_BITS).alias("page")).agg(
            F.bitmap_construct_agg(F.col("slot").bitwiseAND(F.lit((1 << _PAGE_BITS) - 1))).alias("bits"))
        table = np.zeros(1 << (_TABLE_BITS - 3), dtype=np.uint8)
        for page, bits in pages.toLocalIterator():
            table[page << (_PAGE_BITS - 3):(page + 1) << (_PAGE_BITS - 3)] = np.frombuffer(bytes(bits), np.uint8)
        tables.append(table)
    return tables


def overlaps(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id``, ``item_id`` and the best ``overlap`` of each document that holds a passage of an item.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``.
    """
    known = materialize(seeds(benchmark.select(F.col("item_id").alias("doc_id"), "text"), window))
    hits = seeds(docs, window, _bit_tables(known))
    side = known.select(F.col("doc_id").alias("item_id"), "seed", F.col("around").alias("item_around"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ours, theirs = (batch.column(k).flatten().to_numpy().reshape(-1, 2 * window + 1) for k in (2, 3))
            item = np.pad(np.cumsum(theirs != 0, axis=1), ((0, 0), (1, 0)))
            same = np.pad(np.cumsum((theirs != 0) & (ours == theirs), axis=1), ((0, 0), (1, 0)))
            length = item[:, window:] - item[:, :-window]
            equal = same[:, window:] - same[:, :-window]
            # A stretch with fewer words than the window counts only if it holds the whole item.
            whole = (length == window) | (length == item[:, -1:])
            overlap = np.where(whole, equal / np.maximum(length, 1), 0.0).max(axis=1)
            keep = overlap >= similarity
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).filter(pa.array(keep)), batch.column(1).filter(pa.array(keep)),
                 pa.array(overlap[keep])], ["doc_id", "item_id", "overlap"])

    pairs = hits.join(side, "seed").select("doc_id", "item_id", "around", "item_around")
    return pairs.mapInArrow(verify, "doc_id long, item_id long, overlap double").groupBy("doc_id", "item_id").agg(
        F.max("overlap").alias("overlap"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a passage of ``benchmark``; all columns stay as they are.

    Rows are told apart by id and text, so one that leaks takes no other with its id along.
    """
    key = F.xxhash64("doc_id", "text")
    found = overlaps(docs.select(key.alias("doc_id"), "text"), benchmark).select(F.col("doc_id").alias("found"))
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    leaks = broadcast_if_small(materialize(found.distinct()))
    return docs.select(row, key.alias("key")).join(leaks, F.col("key") == F.col("found"), "left_anti").select("row.*")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item, with the item and how much of it agrees."""
    return overlaps(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
