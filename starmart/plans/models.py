"""Models over the warehouse: rating from text, closure risk, weather effect, segments, topics.

All training runs on Spark ML estimators, which fit from partial aggregates
computed in every task (gradients, counts, sufficient statistics); no table is
collected to the driver.  Only bounded results come back: model coefficients,
a vocabulary capped by ``vocab_size``, cluster centres.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import LDA, KMeans
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import (
    HashingTF,
    IDF,
    RegexTokenizer,
    StandardScaler,
    StopWordsRemover,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import split_list
from starmart.plans import ods
from starmart.plans.activity import daily_review_weather, distinct_businesses, latest_review_facts, latest_reviews
from starmart.schemas import COMPLIMENT_FIELDS
from starmart.session import materialize, scratch_path
from starmart.sources.feeds import read_feed

TEXT_FEATURES = 1 << 18
HOLDOUT_START = "2023-01-01 00:00:00"


def _text_stages(input_col: str = "text", features: int = TEXT_FEATURES):
    return [
        RegexTokenizer(inputCol=input_col, outputCol="_words", pattern=r"[^\p{L}\p{N}']+",
                       toLowercase=True, minTokenLength=1),
        HashingTF(inputCol="_words", outputCol="_tf", numFeatures=features),
        IDF(inputCol="_tf", outputCol="_text", minDocFreq=2),
    ]


def star_label(col: str = "stars") -> F.Column:
    """Whole-star class 0..4 (one to five stars) of a rating."""
    return F.least(F.greatest(F.round(F.col(col)).cast("int"), F.lit(1)), F.lit(5)) - 1


def star_rating_from_text(reviews: DataFrame, model_path: str | None = None) -> DataFrame:
    """Train on reviews before the hold-out start, predict 1..5 stars for the hold-out year.

    Text is the only feature: tf-idf of hashed words into a multinomial
    logistic regression.  The fitted pipeline is saved to ``model_path``.
    """
    rated = reviews.where(F.col("stars").isNotNull()).select(
        "id", "date", F.coalesce("text", F.lit("")).alias("text"), star_label().cast("double").alias("label"))
    train = rated.where(F.col("date") < F.lit(HOLDOUT_START).cast("timestamp_ntz"))
    held = rated.where(F.year("date") == 2023)
    lr = LogisticRegression(featuresCol="_text", labelCol="label", family="multinomial",
                            maxIter=60, regParam=0.002, elasticNetParam=0.0)
    model = Pipeline(stages=[*_text_stages(), lr]).fit(train)
    if model_path:
        model.write().overwrite().save(model_path)
    return model.transform(held).select("id", (F.col("prediction") + 1).cast("int").alias("predicted_stars"))


def load_rating_model(path: str) -> PipelineModel:
    """The saved rating pipeline, for scoring new reviews later."""
    return PipelineModel.load(path)


def business_features(business: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per business: declared figures, review statistics and category words (never is_open)."""
    last = reviews.agg(F.max("date")).first()[0]
    per = reviews.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.avg(F.col("stars").cast("double")).alias("avg_review_stars"),
        F.stddev(F.col("stars").cast("double")).alias("sd_review_stars"),
        F.max("date").alias("_last"),
        F.min("date").alias("_first"),
    )
    b = distinct_businesses(business).select(
        "business_id", "is_open", F.col("stars").alias("declared_stars"), "review_count",
        split_list("categories").alias("_cats"))
    j = b.join(per, "business_id", "left")

    def days(c: str) -> F.Column:
        return F.coalesce(F.datediff(F.lit(last).cast("date"), F.col(c).cast("date")), F.lit(10_000))

    return j.select(
        "business_id", "is_open", "_cats",
        F.coalesce("declared_stars", F.lit(3.0)).alias("declared_stars"),
        F.log1p(F.coalesce("review_count", F.lit(0)).cast("double")).alias("log_review_count"),
        F.log1p(F.coalesce("n_reviews", F.lit(0)).cast("double")).alias("log_reviews"),
        F.coalesce("avg_review_stars", F.lit(3.0)).alias("avg_review_stars"),
        F.coalesce("sd_review_stars", F.lit(0.0)).alias("sd_review_stars"),
        F.log1p(days("_last").cast("double")).alias("log_days_since_last"),
        F.log1p(days("_first").cast("double")).alias("log_days_since_first"),
    )


def is_held_out_business(col: str = "business_id") -> F.Column:
    """Businesses whose id starts with a digit, '-' or '_' are held out for evaluation."""
    return F.col(col).rlike(r"^[0-9_-]")


# Closure features: the declared rating and the mean rating of the reviews.
OPEN_FEATURES = ["declared_stars", "avg_review_stars"]


def business_open_classifier(business: DataFrame, reviews: DataFrame,
                             features: list[str] | None = None, use_categories: bool = False) -> DataFrame:
    """p_open for held-out businesses from a logistic regression on the other businesses."""
    feats = business_features(business, reviews)
    numeric = features or OPEN_FEATURES
    stages = [
        VectorAssembler(inputCols=numeric, outputCol="_num"),
        StandardScaler(inputCol="_num", outputCol="_x", withMean=True, withStd=True),
    ]
    if use_categories:
        stages += [
            HashingTF(inputCol="_cats", outputCol="_cat_tf", numFeatures=1 << 12, binary=True),
            VectorAssembler(inputCols=["_x", "_cat_tf"], outputCol="_xc"),
        ]
    stages.append(LogisticRegression(featuresCol="_xc" if use_categories else "_x", labelCol="_label",
                                     maxIter=100, regParam=0.1))
    data = feats.withColumn("_label", F.col("is_open").cast("double"))
    train = data.where(~is_held_out_business() & F.col("_label").isNotNull())
    held = data.where(is_held_out_business())
    # A model with two classes keeps a summary that holds the session, which cannot always be sent to
    # tasks; a stored model comes back without it.
    path = scratch_path(business.sparkSession, "closure-model")
    Pipeline(stages=stages).fit(train).write().save(path)
    return PipelineModel.load(path).transform(held).select(
        "business_id", vector_to_array("probability")[1].alias("p_open"))


def weather_effect_regression(daily: DataFrame) -> DataFrame:
    """OLS of daily mean stars on max temperature and precipitation, one row of coefficients.

    The normal equations come from one aggregate of sums and cross products;
    only that 3x3 system reaches the driver.
    """
    d = daily.where(F.col("avg_stars").isNotNull() & F.col("max_temp").isNotNull()
                    & F.col("precipitation").isNotNull()).select(
        F.col("avg_stars").alias("y"), F.col("max_temp").cast("double").alias("t"),
        F.col("precipitation").cast("double").alias("p"))
    s = d.agg(
        F.count(F.lit(1)).alias("n"), F.sum("t").alias("st"), F.sum("p").alias("sp"), F.sum("y").alias("sy"),
        F.sum(F.col("t") * F.col("t")).alias("stt"), F.sum(F.col("t") * F.col("p")).alias("stp"),
        F.sum(F.col("p") * F.col("p")).alias("spp"), F.sum(F.col("t") * F.col("y")).alias("sty"),
        F.sum(F.col("p") * F.col("y")).alias("spy"), F.sum(F.col("y") * F.col("y")).alias("syy"),
    ).first()
    spark = daily.sparkSession
    schema = "intercept double, b_temp double, b_precip double, days bigint, r2 double"
    n = int(s["n"] or 0)
    if n < 3:
        return spark.createDataFrame([(None, None, None, n, None)], schema)
    xtx = np.array([[n, s["st"], s["sp"]], [s["st"], s["stt"], s["stp"]], [s["sp"], s["stp"], s["spp"]]],
                   dtype=float)
    xty = np.array([s["sy"], s["sty"], s["spy"]], dtype=float)
    beta, *_ = np.linalg.lstsq(xtx, xty, rcond=None)
    sse = s["syy"] - 2 * beta @ xty + beta @ xtx @ beta
    sst = s["syy"] - s["sy"] ** 2 / n
    r2 = float(1 - sse / sst) if sst > 0 else None
    return spark.createDataFrame([(float(beta[0]), float(beta[1]), float(beta[2]), n, r2)], schema)


def user_segments(users: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """user_id, segment: k-means clusters of log-scaled compliment, vote and fan counters."""
    counters = ["useful", "funny", "cool", "fans", "review_count", *COMPLIMENT_FIELDS]
    per_user = users.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        *[F.max(c).alias(c) for c in counters])
    logged = per_user.select("user_id", *[F.log1p(F.coalesce(F.col(c), F.lit(0)).cast("double")).alias(c)
                                          for c in counters])
    model = Pipeline(stages=[
        VectorAssembler(inputCols=counters, outputCol="_v"),
        StandardScaler(inputCol="_v", outputCol="_x", withMean=True, withStd=True),
        KMeans(featuresCol="_x", predictionCol="segment", k=k, seed=seed),
    ]).fit(logged)
    return model.transform(logged).select("user_id", F.col("segment").cast("int"))


def review_topics(reviews: DataFrame, k: int = 8, features: int = 1 << 14, seed: int = 11) -> DataFrame:
    """id, topic, topic_weight: each review's main LDA topic over its hashed words; null for one without words."""
    docs = reviews.select("id", F.coalesce("text", F.lit("")).alias("text"))
    counts = Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="_w", pattern=r"[^\p{L}]+", toLowercase=True,
                       minTokenLength=3),
        StopWordsRemover(inputCol="_w", outputCol="_words"),
        HashingTF(inputCol="_words", outputCol="_counts", numFeatures=features),
    ]).fit(docs).transform(docs)
    # Every iteration reads the counts, so they are stored; reading and splitting the texts is the longer part.
    counts = materialize(counts.select("id", "_counts", (F.size("_words") > 0).alias("_any")))
    model = LDA(featuresCol="_counts", k=k, maxIter=20, optimizer="online", seed=seed,
                topicDistributionCol="_topics").fit(counts)
    scored = model.transform(counts).select("id", F.when(F.col("_any"), vector_to_array("_topics")).alias("_t"))
    best = F.array_max("_t")
    return scored.select("id", (F.array_position("_t", best) - 1).cast("int").alias("topic"),
                         best.alias("topic_weight"))


def useful_votes_regression(reviews: DataFrame) -> DataFrame:
    """id, useful, predicted_useful for hold-out-year reviews from text, rating and author history.

    The history of an author counts their reviews before the hold-out date, and
    for a review among those leaves its own votes out.  The target is
    log1p(useful); the prediction is turned back into votes.
    """
    earlier = F.col("date") < F.lit(HOLDOUT_START).cast("timestamp_ntz")
    authors = reviews.where(earlier).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_reviews"), F.sum("useful").alias("_useful"),
        F.avg(F.col("stars").cast("double")).alias("a_stars"))
    own = earlier.cast("int")
    data = reviews.where(F.col("useful").isNotNull() & (F.col("useful") >= 0)).join(
        authors, "user_id", "left").select(
        "id", "date", "useful", F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(F.col("stars").cast("double"), F.lit(3.0)).alias("r_stars"),
        F.log1p(F.length(F.coalesce("text", F.lit(""))).cast("double")).alias("r_len"),
        F.log1p(F.coalesce(F.col("_reviews") - own, F.lit(0)).cast("double")).alias("a_reviews"),
        F.log1p(F.greatest(F.coalesce((F.col("_useful") - own * F.col("useful")) / F.greatest(
            F.col("_reviews") - own, F.lit(1)), F.lit(0.0)), F.lit(0.0))).alias("a_useful"),
        F.coalesce("a_stars", F.lit(3.0)).alias("a_stars"),
        F.log1p(F.col("useful").cast("double")).alias("_label"))
    numeric = ["r_stars", "r_len", "a_reviews", "a_useful", "a_stars"]
    stages = [*_text_stages(features=1 << 12),
              VectorAssembler(inputCols=numeric, outputCol="_num"),
              StandardScaler(inputCol="_num", outputCol="_num_s", withMean=True, withStd=True),
              VectorAssembler(inputCols=["_num_s", "_text"], outputCol="_x")]
    train = data.where(F.col("date") < F.lit(HOLDOUT_START).cast("timestamp_ntz"))
    held = data.where(F.year("date") == 2023)
    features = Pipeline(stages=stages).fit(train)
    regression = LinearRegression(featuresCol="_x", labelCol="_label", elasticNetParam=0.0, maxIter=30)
    # How strongly to shrink is chosen on a part of the training reviews.
    strengths = ParamGridBuilder().addGrid(regression.regParam, [0.1, 1.0, 10.0, 100.0]).build()
    choice = TrainValidationSplit(estimator=regression, estimatorParamMaps=strengths, trainRatio=0.8, seed=5,
                                  evaluator=RegressionEvaluator(labelCol="_label"))
    model = choice.fit(materialize(features.transform(train).select("_x", "_label")))
    return model.transform(features.transform(held)).select(
        "id", "useful", F.greatest(F.expm1("prediction"), F.lit(0.0)).alias("predicted_useful"))


# ---------------------------------------------------------------- from a feed root


def _reviews(spark: SparkSession, root: str) -> DataFrame:
    return latest_reviews(ods.ods_review(read_feed(spark, root, "review")))


def _review_facts(spark: SparkSession, root: str) -> DataFrame:
    return latest_review_facts(ods.ods_review(read_feed(spark, root, "review")))


def star_rating_from_text_query(spark: SparkSession, root: str) -> DataFrame:
    return star_rating_from_text(_reviews(spark, root), scratch_path(spark, "rating-model"))


def business_open_classifier_query(spark: SparkSession, root: str) -> DataFrame:
    return business_open_classifier(read_feed(spark, root, "business"), _review_facts(spark, root))


def weather_effect_regression_query(spark: SparkSession, root: str) -> DataFrame:
    temp = ods.ods_temperature(read_feed(spark, root, "temperature"))
    precip = ods.ods_precipitation(read_feed(spark, root, "precipitation"))
    return weather_effect_regression(daily_review_weather(_review_facts(spark, root), temp, precip))


def user_segments_query(spark: SparkSession, root: str) -> DataFrame:
    return user_segments(read_feed(spark, root, "users"))


def review_topics_query(spark: SparkSession, root: str) -> DataFrame:
    return review_topics(_reviews(spark, root))


def useful_votes_regression_query(spark: SparkSession, root: str) -> DataFrame:
    return useful_votes_regression(_reviews(spark, root))
