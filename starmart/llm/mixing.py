"""A mix of sources that meets target weights, by weighted fair queueing.

Every source is a queue of its documents in a fixed random order.  A document's
virtual finish time is the number of words its source has sent up to and with
it, divided by the source's target.  All queues are merged by finish time and
cut where the mix has its total number of words, so each source has then sent
about its target.  A source whose target exceeds its size is sent again from
the start, up to three times in all.

Running totals are taken over ranges of the sorted rows, each in a task of its
own, so neither a large source nor the whole mix gathers in one place.

Null texts have no words.  A null source is a source of its own, the last in
order.  Repeated rows have the same place in the queue and are taken or left
together.  An empty table gives an empty result, and documents without words
are never taken.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.session import broadcast_if_small, materialize

# Weights of the sources in order of their names, repeated as often as needed.
WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3

# Rows that a task sorts and sums at once.
RANGE_ROWS = 1_000_000


def n_words(text: str | Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def running_total(rows: DataFrame, ranges: int, group: Sequence[str], order: Sequence[str], value: str) -> DataFrame:
    """``rows`` with ``total``: the sum of ``value`` over the group's rows up to and with each one in ``order``.

    The rows are sorted in ``ranges`` tasks.  Those that tie on ``order`` share their total.
    """
    keys = [*group, *order]
    ranged = materialize(rows.repartitionByRange(ranges, *keys)
                         .withColumn("_part", F.spark_partition_id()))
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy("_part", *group).agg(F.sum(value).alias("_sum"))
    offsets = sums.select("_part", *group, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_part", *group).orderBy(*order)
    return ranged.join(offsets, ["_part", *group]).select(
        *rows.columns, (F.col("_before") + F.sum(value).over(within)).alias("total"))


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``source``, ``number``, ``source_size`` and ``target`` from ``sizes(source, source_size)``, a row each.

    The targets share the total by weight.  None exceeds ``max_repeats`` times
    its source's size; what a full source leaves goes to the others by weight.
    """
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.col("number") - 1, F.lit(len(weights))) + 1)
    most = F.col("source_size") * float(max_repeats)
    rows = sizes.withColumn("number", number).withColumns({"_weight": weight, "_most": most})
    # Sources fill up in order of size over weight.  Before each one, the level is what the sources from
    # there on would get for each unit of weight; the first that is not full at its level sets the level of all.
    filling = Window.orderBy(F.col("_most") / F.col("_weight"), "number")
    rest = filling.rowsBetween(0, Window.unboundedFollowing)
    full = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("_most").over(full), F.lit(0.0))
             ) / F.sum("_weight").over(rest)
    rows = rows.withColumn("_level", level).withColumn(
        "_level", F.min(F.when(F.col("_most") >= F.col("_level") * F.col("_weight"),
                               F.struct(F.col("_most") / F.col("_weight"), "number", F.col("_level").alias("level")))
                        ).over(everything)["level"])
    return rows.select("source", "number", "source_size",
                       F.least("_most", F.col("_level") * F.col("_weight")).alias("target"))


def mixed(rows: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``source``, ``source_size``, ``target`` and where the mix leaves each source.

    ``rows`` has ``source``, ``size`` and ``place``, the random order.  The mix
    holds every document ``rounds`` times, and once more if its place is not
    after ``last``.
    """
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = materialize(source_targets(sizes, weights, max_repeats))
    ranges = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                 max_repeats * rows.count() // RANGE_ROWS)
    queued = rows.where(F.col("size") > 0).join(
        broadcast_if_small(sources), rows["source"].eqNullSafe(sources["source"])).select(
        "number", "source_size", "target", "place", "size")
    queued = running_total(queued, ranges, ["number"], ["place"], "size")
    rounds = queued.withColumn("round", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1)))).withColumn(
        "finish", (F.col("round") * F.col("source_size") + F.col("total")) / F.col("target"))
    merged = running_total(rounds.select("finish", "number", "round", "place", "size"),
                           ranges, [], ["finish", "number"], "size")
    budget = sources.agg(F.sum("source_size").alias("budget"))  # a single row
    ends = merged.join(F.broadcast(budget)).where(F.col("total") <= F.col("budget")).groupBy("number").agg(
        F.max(F.struct("round", "place")).alias("end"))
    return sources.join(ends, "number", "left").select(
        "source", "source_size", "target", F.coalesce("end.round", F.lit(0)).alias("rounds"),
        F.col("end.place").alias("last"))


def _place(docs: DataFrame) -> Column:
    return F.xxhash64(docs["doc_id"], docs["text"])


def _repeats(size: Column, place: Column) -> Column:
    """How often the mix holds a document."""
    once_more = F.coalesce(place <= F.col("last"), F.lit(False)).cast("int")
    return F.when(size > 0, F.col("rounds") + once_more).otherwise(0)


def shares(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """For every row of ``docs(doc_id, text, source)``: its words, its source's target and the words taken."""
    rows = materialize(docs.select("doc_id", "source", n_words("text").alias("size"), _place(docs).alias("place")))
    ends = materialize(mixed(rows, weights, max_repeats)).withColumnRenamed("source", "_source")
    joined = rows.join(broadcast_if_small(ends), F.col("source").eqNullSafe(F.col("_source")))
    return joined.select("doc_id", "size", "source_size", "target",
                         (F.col("size") * _repeats(F.col("size"), F.col("place"))).alias("taken"), "source")


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``docs`` as the mix holds them: rows left out are gone, rows taken again are repeated."""
    rows = materialize(docs.select("source", n_words("text").alias("size"), _place(docs).alias("place")))
    ends = materialize(mixed(rows, weights, max_repeats))
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    whole = docs.select(row, n_words("text").alias("_size"), _place(docs).alias("_place"))
    joined = whole.join(broadcast_if_small(ends), F.col("row.source").eqNullSafe(ends["source"]))
    times = _repeats(F.col("_size"), F.col("_place"))
    return joined.withColumn("_times", times).where(F.col("_times") > 0).select(
        "row", F.explode(F.sequence(F.lit(1), F.col("_times")))).select("row.*")


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document the mix takes."""
    return shares(spark.read.parquet(f"{root}/documents.parquet"))
