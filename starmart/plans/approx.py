"""Approximate and sampled review statistics for very large review volumes.

Each report uses a mergeable sketch that is combined partially in every task
(HyperLogLog for distinct counts, a quantile summary for percentiles,
Misra-Gries for heavy hitters) or hashing (MinHash bands, Bernoulli
sampling), so the work splits over any number of executors and no group is
ever collected whole.
"""

from __future__ import annotations

from pyspark.ml.feature import NGram, RegexTokenizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.sketches import frequent_items
from starmart.plans import ods
from starmart.plans.activity import latest_review_facts, latest_reviews
from starmart.session import materialize
from starmart.sources.feeds import read_feed

HLL_LG_K = 12          # 4,096 registers: about 1.6% relative standard error
QUANTILE_ACCURACY = 10_000
HEAVY_SHARE = 0.01
HEAVY_COUNTERS = 2_000  # Misra-Gries counters: estimates within N/2001 below the truth
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20240101


def approx_distinct_reviewers(reviews: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """business_id, reviewers: HyperLogLog estimate of distinct non-null user ids per business."""
    sketch = F.hll_sketch_agg(F.col("user_id"), lg_k)
    return (reviews.where(F.col("business_id").isNotNull())
            .groupBy("business_id").agg(sketch.alias("_s"))
            .select("business_id", F.round(F.hll_sketch_estimate("_s")).cast("bigint").alias("reviewers")))


def approx_heavy_businesses(reviews: DataFrame, share: float = HEAVY_SHARE,
                            counters: int = HEAVY_COUNTERS) -> DataFrame:
    """Businesses with at least ``share`` of all reviews, from one bounded-memory pass.

    Misra-Gries estimates are at most N/(counters+1) below the truth, so
    reporting estimates of at least (share - N/(counters+1)/N) N finds every
    business at ``share`` and none far below it.
    """
    spark = reviews.sparkSession
    estimates, n = frequent_items(reviews.where(F.col("business_id").isNotNull()), "business_id", counters)
    if n == 0:
        return spark.createDataFrame([], "business_id string, reviews bigint, share double")
    floor = share * n - n / (counters + 1)
    return estimates.where(F.col("estimate") >= F.lit(floor)).select(
        F.col("item").alias("business_id"), F.col("estimate").alias("reviews"),
        (F.col("estimate") / F.lit(float(n))).alias("share"))


def approx_review_length_quantiles(reviews: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per non-null star rating: reviews with text and approximate 50/90/99th length percentiles."""
    q = F.percentile_approx("text_length", [0.5, 0.9, 0.99], accuracy)
    return (reviews.where(F.col("stars").isNotNull() & F.col("text_length").isNotNull())
            .groupBy("stars").agg(F.count(F.lit(1)).alias("reviews"), q.alias("_q"))
            .select("stars", "reviews", F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p90"), F.col("_q")[2].cast("int").alias("p99")))


def shingle_sets(reviews: DataFrame, width: int = 5, keep: tuple[str, ...] = ("id",)) -> DataFrame:
    """``keep``, sh, text_id: hashes of the distinct runs of ``width`` lower-cased words, and a hash of them all.

    Texts with fewer words are left out.  Tokenising and n-gram building run as compiled ML feature transformers.
    """
    tokens = RegexTokenizer(inputCol="text", outputCol="_words", pattern=r"\s+", gaps=True,
                            toLowercase=True, minTokenLength=1)
    grams = NGram(n=width, inputCol="_words", outputCol="_grams")
    docs = grams.transform(tokens.transform(reviews.where(F.col("text").isNotNull()).select(*keep, "text")))
    return docs.where(F.size("_words") >= width).select(
        *keep, F.array_sort(F.array_distinct(F.transform("_grams", lambda g: F.xxhash64(g)))).alias("sh")
    ).withColumn("text_id", F.sha2(F.col("sh").cast("string"), 256))


def alike_texts(docs: DataFrame, threshold: float = 0.8, bands: int = 10, rows: int = 5) -> DataFrame:
    """text_a, text_b, similarity: different texts of ``shingle_sets`` whose sets have Jaccard >= threshold.

    Only one review of each text is compared: its MinHash signature of
    ``bands * rows`` hashes is cut into bands, and texts that share a whole
    band are candidates (for similarity 0.8 with probability
    1 - (1 - 0.8^5)^10 = 0.98).  Every candidate is then checked with its exact
    Jaccard similarity.
    """
    texts = materialize(docs.groupBy("text_id").agg(F.first("sh").alias("sh")))
    hashed = texts.select("text_id", F.explode("sh").alias("_h"))
    n = bands * rows
    sig = hashed.groupBy("text_id").agg(*[F.min(F.xxhash64(F.lit(i), "_h")).alias(f"_m{i}") for i in range(n)])
    band_keys = F.array(*[
        F.xxhash64(F.lit(b), *[F.col(f"_m{b * rows + j}") for j in range(rows)]) for b in range(bands)
    ])
    keyed = materialize(sig.select("text_id", F.posexplode(band_keys).alias("band", "key")))
    a = keyed.select(F.col("text_id").alias("text_a"), "band", "key")
    b = keyed.select(F.col("text_id").alias("text_b"), "band", "key")
    candidates = a.join(b, ["band", "key"]).where(F.col("text_a") < F.col("text_b")).select(
        "text_a", "text_b").distinct()
    sa = texts.select(F.col("text_id").alias("text_a"), F.col("sh").alias("sa"))
    sb = texts.select(F.col("text_id").alias("text_b"), F.col("sh").alias("sb"))
    common = F.size(F.array_intersect("sa", "sb"))
    return (candidates.join(sa, "text_a").join(sb, "text_b")
            .select("text_a", "text_b", (common / (F.size("sa") + F.size("sb") - common)).alias("similarity"))
            .where(F.col("similarity") >= threshold))


def near_duplicate_pairs(reviews: DataFrame, threshold: float = 0.8, width: int = 5) -> DataFrame:
    """id_a, id_b, similarity: review pairs whose 5-word shingle sets have Jaccard >= threshold.

    Texts are compared once each (see ``alike_texts``).  Pairs of reviews are
    written out last, from texts that are alike; their number follows the output.
    """
    docs = materialize(shingle_sets(reviews, width))
    same = docs.select(F.col("text_id").alias("text_a"), F.col("text_id").alias("text_b"),
                       F.lit(1.0).alias("similarity")).distinct()
    both = alike_texts(docs, threshold).unionByName(same)
    left = docs.select(F.col("text_id").alias("text_a"), F.col("id").alias("x"))
    right = docs.select(F.col("text_id").alias("text_b"), F.col("id").alias("y"))
    return (both.join(left, "text_a").join(right, "text_b")
            .where((F.col("text_a") != F.col("text_b")) | (F.col("x") < F.col("y")))
            .select(F.least("x", "y").alias("id_a"), F.greatest("x", "y").alias("id_b"), "similarity"))


def sample_by_stars(reviews: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> DataFrame:
    """Each review kept independently with probability ``fraction``, the same in every star stratum.

    The draw is a hash of (seed, id), so it does not depend on partitioning or
    task order and a seed gives the same sample on every run.
    """
    scale = 1 << 30
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(scale))
    return reviews.where(draw < F.lit(int(fraction * scale)))


# ---------------------------------------------------------------- from a feed root


def _ods_reviews(spark: SparkSession, root: str) -> DataFrame:
    return ods.ods_review(read_feed(spark, root, "review"))


def approx_distinct_reviewers_per_business_query(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_reviewers(_ods_reviews(spark, root))


def approx_heavy_businesses_query(spark: SparkSession, root: str) -> DataFrame:
    return approx_heavy_businesses(_ods_reviews(spark, root))


def approx_review_length_quantiles_query(spark: SparkSession, root: str) -> DataFrame:
    return approx_review_length_quantiles(latest_review_facts(_ods_reviews(spark, root)))


def near_duplicate_reviews_query(spark: SparkSession, root: str) -> DataFrame:
    return near_duplicate_pairs(latest_reviews(_ods_reviews(spark, root)))


def sample_reviews_by_stars_query(spark: SparkSession, root: str) -> DataFrame:
    return sample_by_stars(latest_reviews(_ods_reviews(spark, root)))
