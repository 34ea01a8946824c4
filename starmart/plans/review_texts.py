"""What reviews say: the words that mark a business, and texts posted again and again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.operators.graph import connected_components
from starmart.plans import ods
from starmart.plans.activity import _R, latest_reviews
from starmart.plans.approx import alike_texts, shingle_sets
from starmart.session import materialize
from starmart.sources.feeds import read_feed

KEYWORDS = 10


def business_keywords(reviews: DataFrame, top: int = KEYWORDS) -> DataFrame:
    """business_id, rank, word, reviews, score: the words that set a business's reviews apart.

    A word scores the number of the business's reviews with it, times the
    logarithm of how rare it is among businesses.  Words that every business
    has score 0 and are left out.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{M}]++"), F.lit(0)))
    counted = materialize(reviews.select("business_id", F.explode(words).alias("word"))
                          .groupBy("business_id", "word").agg(F.count(F.lit(1)).alias("reviews")))
    spread = counted.groupBy("word").agg(F.count(F.lit(1)).alias("spread"))
    businesses = counted.agg(F.count_distinct("business_id").alias("businesses"))  # a single row
    rarity = spread.join(F.broadcast(businesses)).where(F.col("spread") < F.col("businesses")).select(
        "word", F.log(F.col("businesses") / F.col("spread")).alias("rarity"))
    scored = counted.join(rarity, "word").withColumn("score", F.round(F.col("reviews") * F.col("rarity"), 6))
    best = Window.partitionBy("business_id").orderBy(F.col("score").desc(), "word")
    return scored.where(F.col("score") > 0).withColumn("rank", F.row_number().over(best)).where(
        F.col("rank") <= top).select("business_id", "rank", "word", "reviews", "score")


def copied_review_groups(reviews: DataFrame) -> DataFrame:
    """id, group_id, copies, users: reviews joined by chains of near copies, in groups of two or more.

    Reviews with the same words count as one text while texts are compared, so
    a text posted hundreds of times costs no more than one posted once.
    """
    docs = materialize(shingle_sets(reviews, keep=("id", "user_id")))
    pairs = materialize(alike_texts(docs).select(F.col("text_a").alias("src"), F.col("text_b").alias("dst")))
    edges = pairs.unionByName(pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    reached = connected_components(edges.select(F.col("src").alias("id")).distinct(), edges)
    members = docs.select("id", "user_id", "text_id").join(
        reached.withColumnRenamed("id", "text_id"), "text_id", "left").select(
        "id", "user_id", F.coalesce("component", "text_id").alias("component"))
    groups = members.groupBy("component").agg(
        F.min("id").alias("group_id"), F.count(F.lit(1)).alias("copies"), F.count_distinct("user_id").alias("users"))
    return members.join(groups.where(F.col("copies") > 1), "component").select("id", "group_id", "copies", "users")


# ---------------------------------------------------------------- from a feed root


def business_keywords_query(spark: SparkSession, root: str) -> DataFrame:
    return business_keywords(latest_reviews(ods.ods_review(read_feed(spark, root, "review"))))


def copied_review_groups_query(spark: SparkSession, root: str) -> DataFrame:
    return copied_review_groups(latest_reviews(ods.ods_review(read_feed(spark, root, "review"))))


# ---------------------------------------------------------------- reference SQL (DuckDB)

BUSINESS_KEYWORDS_SQL = rf"""
WITH {_R},
w AS (SELECT business_id, unnest(list_distinct(regexp_extract_all(lower(text), '[\p{{L}}\p{{M}}]+'))) AS word FROM r),
c AS (SELECT business_id, word, count(*) AS reviews FROM w GROUP BY ALL),
s AS (SELECT word, count(*) AS spread FROM c GROUP BY word),
x AS (SELECT business_id, word, reviews,
             round(reviews * ln((SELECT count(DISTINCT business_id) FROM c) / spread), 6) AS score
      FROM c JOIN s USING (word)),
k AS (SELECT business_id, CAST(row_number() OVER (PARTITION BY business_id ORDER BY score DESC, word) AS INTEGER) AS rank,
             word, reviews, score FROM x WHERE score > 0)
SELECT * FROM k WHERE rank <= 10
"""
