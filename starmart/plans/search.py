"""Search in review texts: an inverted index, written once, of which a search reads only its words.

The index has a row for each word of a review, in files by a hash of the word
and sorted by word, so a search opens a few files and skips most of each.
Reviews are ranked by how often they hold the search's words, how rare these are,
and how short the review is (BM25).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.plans import ods
from starmart.plans.activity import LATEST_REVIEWS_SQL, latest_reviews
from starmart.session import TASK_BYTES, materialize, range_partitions, repartition_by, scratch_path
from starmart.sources.feeds import read_feed

SEARCHES = ("friendly staff", "cold soup", "crème brûlée", "Coffee", "lost reservation")
TOP = 10

# How soon more of the same word stops to count, and how much long reviews are held back.
SATURATION = 1.2
LENGTH_SHARE = 0.75

PARTS = 64
# Postings of a common word are spread over several files.
SPREAD = 8
_POSTING = "word string, id string, times long, length long, part int"


def words(text: str | Column) -> Column:
    """The lower-cased runs of letters and digits."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))


def _part(word: str) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(PARTS)).cast("int")


def word_counts(reviews: DataFrame) -> DataFrame:
    """``word``, ``id``, ``times`` and ``length`` for each word of each review.

    A review's words are sorted and counted within its row, so no task keeps the words of many reviews.
    """
    found = reviews.select("id", F.sort_array(words("text")).alias("words")).where(F.size("words") > 0)
    first = F.filter(F.sequence(F.lit(1), F.size("words")), lambda i: (i == 1) | (
        F.get("words", i - 1) != F.get("words", i - 2)))
    counts = F.transform("first", lambda i, k: F.struct(
        F.get("words", i - 1).alias("word"),
        (F.coalesce(F.get("first", k + 1), F.size("words") + 1) - i).cast("long").alias("times")))
    return found.withColumn("first", first).select(
        "id", F.size("words").cast("long").alias("length"), F.explode(counts).alias("found")).select(
        "found.word", "id", "found.times", "length")


def write_index(reviews: DataFrame, path: str) -> None:
    """Index ``reviews(id, text)`` in the new folder ``path``; reviews without words are left out."""
    # More reviews are sorted by more tasks, and the postings of a word go to more files.
    spread = F.pmod(F.xxhash64("id"), F.lit(max(SPREAD, 4 * range_partitions(reviews, TASK_BYTES) // PARTS)))
    (repartition_by(word_counts(reviews).withColumn("part", _part("word")), "part", spread)
     .sortWithinPartitions("part", "word").write.partitionBy("part").parquet(f"{path}/postings"))
    stored = reviews.sparkSession.read.schema(_POSTING).parquet(f"{path}/postings")
    totals = stored.agg(F.sum("times").alias("words"), F.count_distinct("id").alias("reviews"))
    totals.write.parquet(f"{path}/totals")


def search(spark: SparkSession, path: str, searches: Sequence[str], top: int = TOP) -> DataFrame:
    """``search``, ``rank``, ``id`` and ``score`` of the best reviews for each search, read from the index at ``path``."""
    asked = materialize(spark.createDataFrame([(s,) for s in searches], "search string").distinct().select(
        "search", F.explode(F.array_distinct(words("search"))).alias("word")).withColumn("part", _part("word")))
    wanted = [(row.part, row.word) for row in asked.select("part", "word").distinct().collect()]
    # Literals, so that the scan is pruned to files and row groups.
    found = spark.read.schema(_POSTING).parquet(f"{path}/postings").where(
        F.col("part").isin([p for p, _ in wanted]) & F.col("word").isin([w for _, w in wanted])).drop("part")
    totals = spark.read.parquet(f"{path}/totals").first()
    held = found.groupBy("word").agg(F.count(F.lit(1)).alias("held"))  # one row for each searched word
    rarity = F.log(1 + (totals.reviews - F.col("held") + 0.5) / (F.col("held") + 0.5))
    mean = (totals.words or 0) / max(totals.reviews, 1)
    long = 1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / F.lit(float(mean or 1))
    weight = rarity * (SATURATION + 1) * F.col("times") / (F.col("times") + SATURATION * long)
    scored = (found.join(F.broadcast(held), "word").join(F.broadcast(asked.drop("part")), "word")
              .groupBy("search", "id").agg(F.round(F.sum(weight), 6).alias("score")))
    rank = F.row_number().over(Window.partitionBy("search").orderBy(F.desc("score"), "id"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= top).select("search", "rank", "id", "score")


def search_reviews_query(spark: SparkSession, root: str) -> DataFrame:
    """Index the latest version of every review, then answer some searches."""
    path = scratch_path(spark, "search")
    write_index(latest_reviews(ods.ods_review(read_feed(spark, root, "review"))), path)
    return search(spark, path, SEARCHES)


# ---------------------------------------------------------------- reference SQL (DuckDB)

SEARCH_REVIEWS_SQL = f"""
WITH r AS ({LATEST_REVIEWS_SQL}),
w AS (SELECT id, unnest(regexp_extract_all(lower(text), '[\\p{{L}}\\p{{Nd}}]+')) AS word FROM r),
l AS (SELECT id, count(*) AS length FROM w GROUP BY id),
t AS (SELECT count(*) AS n, avg(length) AS mean FROM l),
f AS (SELECT id, word, count(*) AS f FROM w GROUP BY id, word),
h AS (SELECT word, count(*) AS held FROM f GROUP BY word),
q AS (SELECT DISTINCT search, unnest(regexp_extract_all(lower(search), '[\\p{{L}}\\p{{Nd}}]+')) AS word
      FROM (SELECT unnest([{', '.join(f"'{s}'" for s in SEARCHES)}]) AS search)),
s AS (SELECT search, id, round(sum(ln(1 + (n - held + 0.5) / (held + 0.5)) * 2.2 * f
                                   / (f + 1.2 * (0.25 + 0.75 * length / mean))), 6) AS score
      FROM q JOIN f USING (word) JOIN h USING (word) JOIN l USING (id), t GROUP BY search, id),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY search ORDER BY score DESC, id) AS INT) AS rank FROM s)
SELECT search, rank, id, score FROM k WHERE rank <= 10
"""
