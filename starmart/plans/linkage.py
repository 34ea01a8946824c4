"""One business under several ids: found by learned match weights, its reviews filed under one id.

Listings are compared only where they agree in state, city, nearly the name, and
the street or the place.  Each comparison gives a level of agreement, such as "the
address differs by one letter".  How often unrelated listings reach a level is
counted on random pairs; how often listings of one business do is learned from
the candidates by expectation maximisation, which needs no marked pairs.  The
logarithm of the ratio is a level's weight (Fellegi and Sunter).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import strip_space
from starmart.operators.graph import connected_components
from starmart.plans.activity import distinct_businesses
from starmart.session import broadcast_if_small, materialize

# Listings as likely as this to be one business are merged.
LIKELY = 0.95

# What two listings must have in common besides the name: so many characters at either end of the
# address (half as many at the end of a short one), or a place at so many degrees.
ADDRESS_END = 12
PLACE_DEGREES = 0.01

_COLUMNS = ("name", "address", "city", "state", "latitude", "longitude", "is_open", "postal_code")
# Comparisons with their levels, from none to full agreement; a null is no evidence.
LEVELS = {"name": 4, "address": 4, "place": 3, "postal_code": 2, "is_open": 2}


def _plain(column: str) -> Column:
    """Lower-case text without outer white space; null if that leaves nothing."""
    return F.nullif(F.lower(strip_space(column)), F.lit(""))


def _listings(business: DataFrame) -> DataFrame:
    texts = {c: _plain(c) for c in ("name", "address", "city", "state", "postal_code")}
    return distinct_businesses(business).select("business_id", *_COLUMNS).withColumns(texts)


def _near_names(name: Column) -> Column:
    """The name, and the name without any one of its characters: names one edit apart share one of these."""
    return F.array_distinct(F.transform(F.sequence(F.lit(0), F.length(name)), lambda i: F.concat(
        F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name)))))


def candidates(listings: DataFrame) -> DataFrame:
    """Pairs ``a`` < ``b`` of listings in one city with nearly one name, near one place or with one end of the address in common."""
    places = F.array(*(F.concat_ws(":", F.floor(F.col("latitude") / PLACE_DEGREES + 0.5 * i),
                                   F.floor(F.col("longitude") / PLACE_DEGREES + 0.5 * j), F.lit(f"{i}{j}"))
                       for i in (0, 1) for j in (0, 1)))
    street = F.array_compact(F.array(
        F.left("address", F.lit(ADDRESS_END)), F.right("address", F.lit(ADDRESS_END)),
        F.when(F.length("address") <= ADDRESS_END + 1, F.right("address", F.lit(ADDRESS_END // 2)))))
    shared = F.concat(F.when(F.col("latitude").isNotNull() & F.col("longitude").isNotNull(), places).otherwise(F.array()),
                      F.when(F.col("address").isNotNull(), street).otherwise(F.array()))
    keyed = listings.where(F.col("name").isNotNull()).select(
        "business_id", "state", "city", F.explode(_near_names(F.col("name"))).alias("near"), shared.alias("shared"))
    keyed = keyed.withColumn("shared", F.explode("shared")).select(
        "business_id", F.xxhash64("state", "city", "near", "shared").alias("key")).distinct()
    a, b = (keyed.select(F.col("business_id").alias(side), "key") for side in "ab")
    # Each listing has hundreds of keys, so neither side is small, whatever its source's size suggests.
    return a.join(b.hint("merge"), "key").where(F.col("a") < F.col("b")).select("a", "b").distinct()


def _compared(pairs: DataFrame, listings: DataFrame) -> DataFrame:
    """``pairs`` with ``levels``, an array in the order of LEVELS; -1 where there is nothing to compare."""
    for side in "ab":
        pairs = pairs.join(listings.select(F.col("business_id").alias(side), F.struct(*_COLUMNS).alias(f"_{side}")), side)
    a, b = F.col("_a"), F.col("_b")

    def edits(column: str) -> Column:
        return F.levenshtein(a[column], b[column])

    degrees = F.greatest(F.abs(a["latitude"] - b["latitude"]), F.abs(a["longitude"] - b["longitude"]))
    levels = {
        "name": F.when(edits("name") == 0, 3).when(edits("name") == 1, 2)
                 .when(edits("name") <= F.length(a["name"]) / 4, 1).otherwise(0),
        "address": F.when(edits("address") == 0, 3).when(edits("address") == 1, 2)
                    .when(edits("address") <= 3, 1).when(edits("address") > 3, 0),
        "place": F.when(degrees <= PLACE_DEGREES / 1000, 2).when(degrees <= PLACE_DEGREES, 1).when(degrees > PLACE_DEGREES, 0),
        "postal_code": (a["postal_code"] == b["postal_code"]).cast("int"),
        "is_open": (a["is_open"] == b["is_open"]).cast("int"),
    }
    return pairs.select("a", "b", F.array(*(F.coalesce(levels[c], F.lit(-1)) for c in LEVELS)).alias("levels"))


def _counted(compared: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The different arrays of levels, few whatever the input, and how many pairs have each."""
    rows = compared.groupBy("levels").count().collect()
    return np.array([r.levels for r in rows], dtype=int).reshape(len(rows), len(LEVELS)), np.array([r["count"] for r in rows])


def _shares(levels: np.ndarray, weight: np.ndarray, usual: list[np.ndarray] | None = None) -> list[np.ndarray]:
    """For each comparison, the share of every level among pairs that have one; no level is impossible.

    One more pair is counted, spread like the ``usual`` shares, so that a level never seen speaks for nothing.
    """
    found = []
    for k, size in enumerate(LEVELS.values()):
        known = levels[:, k] >= 0
        counts = np.bincount(levels[known, k], weight[known], size) + (usual[k] if usual else 1 / size)
        found.append(counts / counts.sum())
    return found


def _evidence(levels: np.ndarray, matched: list[np.ndarray], unrelated: list[np.ndarray]) -> np.ndarray:
    """The summed weights of each array of levels, as natural logarithms."""
    total = np.zeros(len(levels))
    for k, (m, u) in enumerate(zip(matched, unrelated)):
        known = levels[:, k] >= 0
        total[known] += np.log(m / u)[levels[known, k]]
    return total


def same_business(business: DataFrame, likely: float = LIKELY) -> DataFrame:
    """``business_id`` and ``kept_id``, the smallest id of all listings judged to be the same business."""
    listings = materialize(_listings(business))
    compared = materialize(_compared(candidates(listings), listings))
    levels, counts = _counted(compared)
    if not len(levels):
        return listings.select("business_id", F.col("business_id").alias("kept_id"))

    size = max(1, listings.count())
    a, b = (listings.select(F.col("business_id").alias(side), F.pmod(F.xxhash64("business_id", F.lit(side)), F.lit(size))
                            .alias("draw")) for side in "ab")
    unrelated = _shares(*_counted(_compared(a.join(b, "draw").where("a <> b").select("a", "b"), listings)))

    # At first, pairs count as one business by where they agree least, so that branches of a chain do not lead.
    tops = np.array(list(LEVELS.values())) - 1
    chance = np.clip(np.where(levels >= 0, levels / tops, 1).min(axis=1), 0.01, 0.99)
    for _ in range(100):
        matched, prior = _shares(levels, counts * chance, unrelated), np.clip((counts * chance).sum() / counts.sum(), 0.01, 0.99)
        after = 1 / (1 + np.exp(-_evidence(levels, matched, unrelated) - np.log(prior / (1 - prior))))
        done, chance = np.abs(after - chance).max() < 1e-6, after
        if done:
            break
    chosen = [",".join(map(str, row)) for row in levels[chance >= likely]]
    links = compared.where(F.array_join("levels", ",").isin(chosen))
    edges = materialize(links.select(F.col("a").alias("src"), F.col("b").alias("dst")).union(links.select("b", "a")))
    groups = connected_components(edges.select(F.col("src").alias("id")).distinct(), edges)
    return listings.select("business_id").join(groups, F.col("business_id") == F.col("id"), "left").select(
        "business_id", F.coalesce("component", "business_id").alias("kept_id"))


def merge_duplicates(spark: SparkSession, business: DataFrame, reviews: DataFrame, path: str) -> DataFrame:
    """Write ``reviews`` under the kept ids to a new folder ``path``; returns every listing with its reviews there.

    Reviews of unknown businesses stay as they are.
    """
    merged = materialize(same_business(business))
    moved = broadcast_if_small(merged.where("business_id <> kept_id"))
    reviews.join(moved, "business_id", "left").withColumn(
        "business_id", F.coalesce("kept_id", "business_id")).select(*reviews.columns).write.parquet(path)
    filed = spark.read.schema(reviews.schema).parquet(path).groupBy("business_id").agg(F.count(F.lit(1)).alias("reviews"))
    return merged.join(filed, "business_id", "left").select(
        "business_id", "kept_id", F.coalesce("reviews", F.lit(0)).alias("reviews"))
