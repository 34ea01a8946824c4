"""Near-duplicate documents by SimHash fingerprints and meet-in-the-middle ball hashing.

Two 64-bit fingerprints that differ in at most ``2 * radius`` bits have a
common variant within ``radius`` flipped bits of each.  Every distinct
fingerprint therefore emits its variants within half the maximum distance;
equal variants meet, and the fingerprints behind them are linked once their
distance is verified.

Variants travel in groups: those that share their leading bits go to the same
bucket as one row, and the task that holds the bucket writes them out and
matches them.  The number of leading bits follows the number of fingerprints,
so a bucket's size does not grow with the corpus.

Texts: null counts as empty; a text without words has fingerprint zero and is
linked like any other.  Repeated rows each get a row in the result.  An empty
table gives an empty result.  A null id takes part in linking, but never names
a group unless the whole group has no id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.texts import slices
from starmart.operators.graph import connected_components
from starmart.session import materialize

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42

# Variants that a task matches at once; a fuller bucket is split by its next bits.
BUCKET_VARIANTS = 4_000_000
_SHINGLE_BLOCK = 1 << 16


def fingerprint(text: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """The SimHash of a UTF-8 text over its word shingles, repeats included."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    stops = [end - 1 for end in accumulate(len(w) + 1 for w in words)]
    starts = [0, *(end + 1 for end in stops[:-1])]
    stops = stops[shingle - 1:] or stops[-1:]
    spans = list(zip(starts, stops))
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(spans), _SHINGLE_BLOCK):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans[at:at + _SHINGLE_BLOCK]], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(spans)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``fingerprint`` (a signed long) of every row."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            found = np.array([fingerprint(t.as_py(), shingle) for t in texts], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(found.view(np.int64))],
                ["doc_id", "text_hash", "fingerprint"])

    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    return rows.mapInArrow(of, "doc_id long, text_hash long, fingerprint long")


# ---------------------------------------------------------------- linking


def _masks(bits: int, flips: int) -> np.ndarray:
    """All numbers of ``bits`` bits with at most ``flips`` of them set."""
    return np.array([sum(1 << b for b in chosen) for n in range(flips + 1) for chosen in combinations(range(bits), n)],
                    dtype=np.uint64)


def links(own: np.ndarray, variant: np.ndarray, left: np.ndarray, free: int,
          max_bits: int, limit: int = BUCKET_VARIANTS) -> Iterator[np.ndarray]:
    """Pairs of fingerprints with a common variant, as arrays of two columns.

    ``own`` holds the fingerprints, ``variant`` what they have become so far,
    ``left`` how many more bits each may flip among the ``free`` low ones.
    """
    if len(own) < 2:
        return
    sizes = [sum(math.comb(free, k) for k in range(n + 1)) for n in range(int(left.max()) + 1)]
    if free and int(np.take(sizes, left).sum()) > limit:
        bit = np.uint64(1 << (free - 1))
        for side in (np.uint64(0), bit):
            away = (variant & bit) != side
            keep = ~away | (left > 0)
            yield from links(own[keep], np.where(away, variant ^ bit, variant)[keep],
                             (left - away)[keep], free - 1, max_bits, limit)
        return
    parts, owners = [], []
    for flips in range(len(sizes)):
        rows = np.flatnonzero(left == flips)
        masks = _masks(free, flips)
        parts.append((variant[rows, None] ^ masks).ravel())
        owners.append(np.repeat(rows, len(masks)))
    variants, owner = np.concatenate(parts), np.concatenate(owners)
    ordered = np.sort(variants)
    shared = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(shared):
        return
    hit = shared[np.minimum(np.searchsorted(shared, variants), len(shared) - 1)] == variants
    variants, found = variants[hit], own[owner[hit]]
    # The owner closest to a variant stands for it: whatever links two others is also found at another variant.
    order = np.lexsort((found, np.bitwise_count(variants ^ found), variants))
    variants, found = variants[order], found[order]
    first = np.flatnonzero(np.r_[True, variants[1:] != variants[:-1]])
    closest = np.repeat(found[first], np.diff(np.r_[first, len(found)]))
    close = (np.bitwise_count(closest ^ found) <= max_bits) & (closest != found)
    if close.any():
        yield np.unique(np.stack([closest[close], found[close]], axis=1), axis=0)


def spanning(pairs: np.ndarray) -> np.ndarray:
    """Each linked value beside the smallest one it is connected to: no more rows than values."""
    values, index = np.unique(pairs, return_inverse=True)
    a, b = index.reshape(-1, 2).T
    label = np.arange(len(values))
    while True:
        low = np.minimum(label[a], label[b])
        after = label.copy()
        np.minimum.at(after, a, low)
        np.minimum.at(after, b, low)
        after = after[after]
        if (after == label).all():
            break
        label = after
    moved = label != np.arange(len(values))
    return np.stack([values[label[moved]], values[moved]], axis=1)


def linked_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``src`` and ``dst`` in both directions: links that join all fingerprints within ``max_bits``.

    ``distinct`` has one row for each ``fingerprint``.
    """
    radius = (max_bits + 1) // 2
    ball = len(_masks(64, radius))
    lead = max(4, math.ceil(math.log2(max(1, distinct.count() * ball / BUCKET_VARIANTS))))
    free = 64 - lead

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flips = _masks(lead, radius)
        for batch in batches:
            own = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for part in np.array_split(own, len(own) * len(flips) // 1_000_000 + 1):
                bucket = ((part >> np.uint64(free))[:, None] ^ flips).ravel()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bucket.view(np.int64)), pa.array(np.repeat(part, len(flips)).view(np.int64))],
                    ["bucket", "fingerprint"])

    def match(group: pa.Table) -> pa.Table:
        bucket = np.uint64(group.column("bucket")[0].as_py())
        own = group.column("fingerprint").to_numpy().view(np.uint64)
        away = (own >> np.uint64(free)) ^ bucket
        left = radius - np.bitwise_count(away).astype(np.int64)
        found = [spanning(p) for p in links(own, own ^ (away << np.uint64(free)), left, free, max_bits)]
        pairs = spanning(np.concatenate(found)) if found else np.zeros((0, 2), np.uint64)
        ends = np.concatenate([pairs, pairs[:, ::-1]]).view(np.int64)
        return pa.table({"src": ends[:, 0], "dst": ends[:, 1]})

    routed = distinct.select("fingerprint").mapInArrow(route, "bucket long, fingerprint long")
    return routed.groupBy("bucket").applyInArrow(match, "src long, dst long").distinct()


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``text_hash``, ``fingerprint``, ``component_id`` and ``component`` of every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links
    of at most ``max_bits`` differing bits, ``component`` the smallest fingerprint.
    """
    rows = materialize(fingerprints(docs, shingle))
    groups = materialize(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    edges = materialize(linked_fingerprints(groups, max_bits))
    nodes = edges.select(F.col("src").alias("id")).distinct()
    reached = connected_components(nodes, edges).withColumnRenamed("id", "fingerprint")
    named = groups.join(reached, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    named = named.join(smallest, "component").select("fingerprint", "component_id", "component")
    return rows.join(named, "fingerprint").select(
        "doc_id", "text_hash", "fingerprint", "component_id", "component")


def one_of_each_group(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with a single row of every group of near duplicates: that with the smallest id (nulls last)."""
    def key(doc_id: str) -> Column:
        return F.struct(F.col(doc_id).isNull().alias("none"), F.coalesce(F.col(doc_id), F.lit(0)).alias("id"))

    found = near_duplicates(docs, shingle, max_bits)
    kept = found.groupBy("component").agg(F.min(F.struct(key("doc_id").alias("id"), "text_hash")).alias("key"))
    whole = docs.select(F.struct(key("doc_id").alias("id"), F.xxhash64("text").alias("text_hash")).alias("key"),
                        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    return whole.join(kept.select("key"), "key").dropDuplicates(["key"]).select("row.*")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal digits and its group of near duplicates."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return near_duplicates(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
