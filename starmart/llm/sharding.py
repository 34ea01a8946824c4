"""Shards of nearly equal bytes that never split a group of equal texts.

Groups are atomic and stand in the order of a digest of their text.  The
smallest capacity that fits them, in this order, into the wanted number of
shards is found by binary search; a greedy pass checks each capacity.  Within
that capacity the cuts go where the rest divides most evenly.

The search runs on the driver over a histogram of the digests' leading digits,
not over groups.  A bar that may hold a cut is split by its next digits until
the capacity is exact, so the histogram stays small for any number of groups.

Null texts count as empty.  Repeated rows each get a slot of their own; rows
that agree in every column may exchange slots.  With fewer groups than shards,
some shards stay empty.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.session import materialize

SHARDS = 16

# Hexadecimal digits that name the first bars, and by how many a split bar's name grows.
FIRST_DIGITS = 4
MORE_DIGITS = 2
KEY_DIGITS = 32

# Rows of a shard are numbered in this many parts.
CELLS = 4096


@dataclass
class _Bar:
    """The rows whose keys start with ``name``: their size, and whether they are of one group."""

    name: str
    size: int
    one_group: bool


class Histogram:
    """Sizes along the order of the keys, finer where it has to be."""

    def __init__(self, bars: list[_Bar]):
        self.bars = sorted(bars, key=lambda bar: bar.name)
        self.sizes = np.array([bar.size for bar in self.bars], dtype=np.int64)
        self.edges = np.r_[0, np.cumsum(self.sizes)]
        self.whole = np.array([bar.one_group for bar in self.bars], dtype=bool)

    @property
    def total(self) -> int:
        return int(self.edges[-1])

    def greedy(self, capacity: int, shards: int, fluid: bool) -> list[int] | None:
        """Where full shards end; None if the last one does not reach the end.

        Bars of several groups can be cut anywhere if ``fluid``, which finds
        capacities no larger than the true one; else nowhere, which finds none smaller.
        """
        ends = [0]
        for _ in range(shards):
            reach = ends[-1] + capacity
            if reach >= self.total:
                return [*ends, self.total]
            bar = int(np.searchsorted(self.edges, reach, "right")) - 1
            ends.append(reach if fluid and not self.whole[bar] else int(self.edges[bar]))
            if ends[-1] <= ends[-2]:
                return None
        return None

    def capacity(self, shards: int, fluid: bool) -> int:
        """The smallest capacity that the greedy pass accepts."""
        low, high = -(-self.total // shards), self.total
        while low < high:
            middle = (low + high) // 2
            if self.greedy(middle, shards, fluid):
                high = middle
            else:
                low = middle + 1
        return low

    def unclear(self, shards: int) -> list[_Bar]:
        """Bars to split before the capacity is known exactly; none once it is."""
        low, high = self.capacity(shards, True), self.capacity(shards, False)
        if low == high:
            return []
        found = set()
        for first, last in zip(self.greedy(low, shards, True)[1:], self.greedy(high, shards, True)[1:]):
            a, b = np.searchsorted(self.edges, sorted((first, last)), "right") - 1
            found.update(range(a, min(b + 1, len(self.bars))))
        return [self.bars[i] for i in sorted(found) if not self.whole[i]]

    def cuts(self, shards: int) -> list[str]:
        """The first key of every shard but the first; shards hold no more than the smallest capacity."""
        capacity = self.capacity(shards, False)
        # From the right: the earliest place from which the rest still fits into so many shards.
        earliest = [self.total]
        for _ in range(shards):
            earliest.append(int(self.edges[np.searchsorted(self.edges, earliest[-1] - capacity)]))
        places = [0]
        for left in range(shards, 1, -1):
            start = places[-1]
            least, most = np.searchsorted(self.edges, [max(earliest[left - 1], start), start + capacity], "right") - 1
            wanted = start + _share(self.sizes[np.searchsorted(self.edges, start):], left)
            options = self.edges[max(least, min(np.searchsorted(self.edges, start, "right"), most)):most + 1]
            places.append(int(options[np.abs(options - wanted).argmin()]))
        names = [bar.name for bar in self.bars] + ["g"]  # after every hexadecimal digit
        return [names[np.searchsorted(self.edges, place)] for place in places[1:]]


def _share(sizes: np.ndarray, shards: int) -> float:
    """What a shard should hold, after groups larger than that have got one of their own."""
    while shards > 1 and len(sizes):
        large = sizes > sizes.sum() / shards
        if not large.any() or large.sum() >= shards:
            break
        sizes, shards = sizes[~large], shards - int(large.sum())
    return sizes.sum() / shards


def cuts(rows: DataFrame, shards: int) -> list[str]:
    """The first key of every shard but the first, for ``rows(key, size)`` with hexadecimal keys."""

    def bars(found: DataFrame, name: Column) -> list[_Bar]:
        sums = found.groupBy(name.alias("name")).agg(
            F.sum("size").alias("size"), (F.min("key") == F.max("key")).alias("one_group"))
        return [_Bar(*row) for row in sums.collect()]

    histogram = Histogram(bars(rows, F.substring("key", 1, FIRST_DIGITS)))
    while split := {bar.name for bar in histogram.unclear(shards)}:
        name, within = F.lit(None).cast("string"), F.lit(False)
        for digits in {len(s) for s in split}:
            inside = F.substring("key", 1, digits).isin([s for s in split if len(s) == digits])
            name = F.when(inside, F.substring("key", 1, digits + MORE_DIGITS)).otherwise(name)
            within = within | inside
        kept = [bar for bar in histogram.bars if bar.name not in split]
        histogram = Histogram(kept + bars(rows.where(within), name))
    return histogram.cuts(shards) if histogram.bars else []


def _place(key: Column, starts: Sequence[str], first: int = 0) -> Column:
    """How many of ``starts`` are not after the key, by halving."""
    if not starts:
        return F.lit(first)
    middle = len(starts) // 2
    return F.when(key < starts[middle], _place(key, starts[:middle], first)).otherwise(
        _place(key, starts[middle + 1:], first + middle + 1))


def sharded(rows: DataFrame, shards: int = SHARDS, key: str = "key", size: str = "size",
            order_by: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``rows`` with ``shard``, from 0, and ``slot``, the place in the shard, in place of ``key``.

    Rows of one ``key`` (hexadecimal text) share a shard.  ``rows`` is read several times: pass a stored
    table.  To store the shards, write the result partitioned by ``shard``.
    """
    starts = cuts(rows.select(F.col(key).alias("key"), F.col(size).cast("long").alias("size")), shards)
    kept = [c for c in rows.columns if c not in (key, "shard", "slot")]
    placed = rows.select(*(F.col(f"`{c}`") for c in kept), _place(F.col(key), starts).alias("shard"),
                         F.pmod(F.xxhash64(*order_by), F.lit(CELLS)).alias("_cell"))
    counts = placed.groupBy("shard", "_cell").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy("shard").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "_cell", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    rank = F.row_number().over(Window.partitionBy("shard", "_cell").orderBy(*order_by, F.xxhash64(*(F.col(f"`{c}`") for c in kept))))
    # At most CELLS rows for each shard.
    return placed.withColumn("_rank", rank).join(F.broadcast(offsets), ["shard", "_cell"]).select(
        *(F.col(f"`{c}`") for c in kept), "shard", (F.col("_before") + F.col("_rank") - 1).alias("slot"))


def text_key(text: str | Column) -> Column:
    """The digest that stands for a text, null like empty."""
    return F.substring(F.sha2(F.coalesce(text, F.lit("")), 256), 1, KEY_DIGITS)


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard and its place there, with the size and checksum of its text."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = materialize(docs.select("doc_id", (F.octet_length("text") + 1).cast("long").alias("size"),
                                   F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
                                   text_key(F.col("text")).alias("key")))
    return sharded(rows).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                                F.lit(None).cast("int").alias("grown_shard"))
