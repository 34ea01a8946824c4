"""Business, user and review activity reports over the clean store tables.

Reviews are taken in their latest version (one row per review id).  Every
report aggregates reviews per business, user or day before it joins a
dimension, so the one business holding a tenth of all reviews arrives at the
join as one row, and ranking windows run over aggregates, never over raw rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions import parse_timestamp, split_list, strip_space
from starmart.operators.versions import latest_versions
from starmart.plans import ods
from starmart.plans import sql_text as q
from starmart.schemas import WEEKDAYS
from starmart.sources.feeds import read_feed

# Parking kinds inside the BusinessParking attribute text.
PARKING_KINDS = ["garage", "street", "validated", "lot", "valet"]


def latest_reviews(ods_review: DataFrame) -> DataFrame:
    """Clean reviews in their latest version: one row per id (see ``latest_versions``)."""
    return latest_versions(ods_review, "id", "date")


def latest_review_facts(ods_review: DataFrame) -> DataFrame:
    """``latest_reviews`` with ``text_length`` in place of ``text``.

    Versions are told apart by a fingerprint of the text, so the text itself
    never leaves the scan.
    """
    short = ods_review.withColumns({"text_length": F.length("text"), "text_hash": F.sha2("text", 256)}).drop("text")
    return latest_reviews(short).drop("text_hash")


def _stars_double() -> F.Column:
    return F.col("stars").cast("double")


def reviews_per_business(reviews: DataFrame) -> DataFrame:
    """business_id, reviews, rated_reviews, stars_sum: partial aggregates per business."""
    return reviews.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("stars").alias("rated_reviews"),
        F.sum(_stars_double()).alias("stars_sum"),
    )


def distinct_businesses(business: DataFrame) -> DataFrame:
    """One row per business_id (rows sharing an id are copies)."""
    return business.dropDuplicates(["business_id"])


def business_rating_from_reviews(business: DataFrame, reviews: DataFrame) -> DataFrame:
    """Recomputed review count and mean stars beside the declared figures."""
    per = reviews_per_business(reviews)
    b = distinct_businesses(business).select(
        "business_id", F.col("review_count").alias("declared_review_count"),
        F.col("stars").alias("declared_stars"),
    )
    j = b.join(per, "business_id", "left")
    return j.select(
        "business_id",
        F.coalesce("reviews", F.lit(0)).cast("bigint").alias("reviews"),
        F.coalesce("rated_reviews", F.lit(0)).cast("bigint").alias("rated_reviews"),
        (F.col("stars_sum") / F.col("rated_reviews")).alias("avg_stars"),
        "declared_review_count", "declared_stars",
    )


def user_activity_reconcile(users: DataFrame, reviews: DataFrame, tips: DataFrame) -> DataFrame:
    """Reviews and tips present per user against the greatest declared review count."""
    u = users.groupBy("user_id").agg(F.max("review_count").alias("declared_review_count"))
    r = reviews.groupBy("user_id").agg(F.count(F.lit(1)).alias("reviews"))
    t = tips.groupBy("user_id").agg(F.count(F.lit(1)).alias("tips"))
    j = u.join(r, "user_id", "left").join(t, "user_id", "left").fillna(0, subset=["reviews", "tips"])
    return j.select(
        "user_id", "reviews", "tips", "declared_review_count",
        (F.col("declared_review_count") - F.col("reviews")).alias("gap"),
    )


def city_key(business: DataFrame) -> DataFrame:
    """business_id, state, city with the city trimmed of white space and lower-cased."""
    return distinct_businesses(business).select(
        "business_id", "state", F.lower(strip_space("city")).alias("city")
    )


def rank_within(groups: list[str], value: str, counts: DataFrame, top: int) -> DataFrame:
    """Competition rank (1 + members with a strictly greater value) of each value per group.

    ``counts`` has one row per (group, value) with ``_members``; the window
    runs over distinct values, not members, so a group holding a third of all
    members costs no more than any other.  Returns groups, value and rank for
    ranks up to ``top``.
    """
    w = Window.partitionBy(*groups).orderBy(F.col(value).desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranked = counts.withColumn("rank", (F.coalesce(F.sum("_members").over(w), F.lit(0)) + 1).cast("int"))
    return ranked.where(F.col("rank") <= top).drop("_members")


def top_businesses_per_city(business: DataFrame, reviews: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` most-reviewed businesses of each (state, city), ties kept."""
    per = reviews.groupBy("business_id").agg(F.count(F.lit(1)).alias("reviews"))
    biz = (
        city_key(business).where(F.col("state").isNotNull() & F.col("city").isNotNull())
        .join(per, "business_id", "left").fillna(0, subset=["reviews"])
    )
    counts = biz.groupBy("state", "city", "reviews").agg(F.count(F.lit(1)).alias("_members"))
    ranks = rank_within(["state", "city"], "reviews", counts, top)
    return biz.join(ranks, ["state", "city", "reviews"]).select(
        "state", "city", "business_id", "reviews", "rank"
    )


def business_categories(business: DataFrame) -> DataFrame:
    """business_id, category: distinct trimmed items of each business's category list."""
    return distinct_businesses(business).select(
        "business_id", F.explode(F.array_distinct(split_list("categories"))).alias("category")
    )


def category_counts(business: DataFrame, reviews: DataFrame) -> DataFrame:
    """Businesses and reviews per category item."""
    per = reviews.groupBy("business_id").agg(F.count(F.lit(1)).alias("_reviews"))
    cats = business_categories(business).join(per, "business_id", "left")
    return cats.groupBy("category").agg(
        F.count(F.lit(1)).alias("businesses"),
        F.coalesce(F.sum("_reviews"), F.lit(0)).cast("bigint").alias("reviews"),
    )


def checkin_times(checkin: DataFrame) -> DataFrame:
    """business_id, ts: every valid time of the joined check-in texts (copies of a row once)."""
    items = checkin.dropDuplicates().select(
        "business_id", F.explode(split_list("date")).alias("_item")
    )
    return items.select("business_id", parse_timestamp("_item").alias("ts")).where(F.col("ts").isNotNull())


def checkin_counts(checkin: DataFrame) -> DataFrame:
    """Per business: valid check-ins, first and last time."""
    return checkin_times(checkin).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("checkins"),
        F.min("ts").alias("first_checkin"),
        F.max("ts").alias("last_checkin"),
    )


def checkin_hour_of_week(checkin: DataFrame) -> DataFrame:
    """Check-ins and distinct businesses per (day of week, hour); Monday is 1."""
    t = checkin_times(checkin).select(
        (F.weekday("ts") + 1).alias("day_of_week"), F.hour("ts").alias("hour"), "business_id"
    )
    return t.groupBy("day_of_week", "hour").agg(
        F.count(F.lit(1)).alias("checkins"),
        F.count_distinct("business_id").alias("businesses"),
    )


def elite_year_items(elite: F.Column) -> F.Column:
    """Four-digit years of an elite list; the pair of items 20,20 stands for 2020."""
    joined = F.array_join(split_list(elite), ",")
    mended = F.regexp_replace(joined, r"(?<![^,])20,20(?![^,])", "2020")
    items = F.split(mended, ",")
    return F.filter(items, lambda x: x.rlike(r"^\d{4}$"))


def elite_years(users: DataFrame) -> DataFrame:
    """Distinct elite users per year and their mean fan count (each user's greatest)."""
    fans = users.groupBy("user_id").agg(F.max("fans").alias("_fans"))
    years = users.select(
        "user_id", F.explode(elite_year_items(F.col("elite"))).alias("_year")
    ).select("user_id", F.col("_year").cast("int").alias("year")).distinct()
    return years.join(fans, "user_id").groupBy("year").agg(
        F.count(F.lit(1)).alias("elite_users"),
        F.avg(F.col("_fans").cast("double")).alias("avg_fans"),
    )


def monthly_business_rating_trend(reviews: DataFrame) -> DataFrame:
    """Per business and month: reviews, mean stars and the running mean up to that month."""
    m = reviews.where(F.col("business_id").isNotNull()).groupBy(
        "business_id", F.date_format("date", "yyyy-MM").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("stars").alias("_rated"),
        F.sum(_stars_double()).alias("_sum"),
    )
    w = Window.partitionBy("business_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return m.select(
        "business_id", "month", "reviews",
        (F.col("_sum") / F.col("_rated")).alias("avg_stars"),
        (F.sum("_sum").over(w) / F.sum("_rated").over(w)).alias("cumulative_avg_stars"),
    )


_HOURS_RANGE = r"^(\d{1,2}):(\d{1,2})-(\d{1,2}):(\d{1,2})$"


def _open_minutes(text: F.Column) -> F.Column:
    """Minutes open for one weekday text H:m-H:m; past midnight wraps; 0:0-0:0 is a full day."""
    ok = text.rlike(_HOURS_RANGE)

    def part(i: int) -> F.Column:
        return F.regexp_extract(text, _HOURS_RANGE, i).cast("int")

    start = part(1) * 60 + part(2)
    end = part(3) * 60 + part(4)
    span = F.when((start == 0) & (end == 0), F.lit(24 * 60)).when(
        end < start, end - start + 24 * 60
    ).otherwise(end - start)
    return F.when(ok, span).otherwise(F.lit(0))


def open_hours_per_week(business: DataFrame) -> DataFrame:
    """Weekdays with opening text and total weekly opening hours per business."""
    b = distinct_businesses(business).where(F.col("hours").isNotNull())
    days = [F.col(f"hours.{d}") for d in WEEKDAYS]
    open_days = reduce(lambda a, c: a + c, [F.when(d.isNotNull(), 1).otherwise(0) for d in days])
    minutes = reduce(lambda a, c: a + c, [F.coalesce(_open_minutes(d), F.lit(0)) for d in days])
    return b.select(
        "business_id", open_days.cast("int").alias("open_days"),
        (minutes / F.lit(60.0)).alias("weekly_hours"),
    )


def parking_attributes(business: DataFrame) -> DataFrame:
    """One boolean column per parking kind from the dict-like BusinessParking text."""
    text = F.col("attributes.BusinessParking")
    b = distinct_businesses(business).where(strip_space(text).startswith("{"))

    def flag(kind: str) -> F.Column:
        v = F.regexp_extract(text, rf"'{kind}'\s*:\s*(True|False|None)", 1)
        return F.when(v == "True", True).when(v == "False", False).otherwise(F.lit(None).cast("boolean"))

    return b.select("business_id", *[flag(k).alias(k) for k in PARKING_KINDS])


def daily_weather_readings(temp: DataFrame, precip: DataFrame) -> DataFrame:
    """date_string, max_temp, min_temp, precipitation: one row per weather day."""
    t = temp.groupBy(F.col("date").alias("date_string")).agg(
        F.max("max").alias("max_temp"), F.min("min").alias("min_temp")
    )
    p = precip.groupBy(F.col("date").alias("date_string")).agg(F.max("precipitation").alias("precipitation"))
    return t.join(p, "date_string", "full")


def daily_review_weather(reviews: DataFrame, temp: DataFrame, precip: DataFrame) -> DataFrame:
    """Per review day: volume and mean stars beside that day's temperature and precipitation."""
    days = reviews.groupBy("date_string").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg(_stars_double()).alias("avg_stars")
    )
    return days.join(daily_weather_readings(temp, precip), "date_string", "left").select(
        "date_string", "reviews", "avg_stars", "max_temp", "min_temp", "precipitation"
    )


def day_wetness(precip: DataFrame) -> DataFrame:
    """date_string, weather_class (wet or dry) for days with precipitation rows."""
    d = precip.groupBy(F.col("date").alias("date_string")).agg(
        F.max("precipitation").alias("_max"),
        F.count(F.lit(1)).alias("_rows"),
        F.count(F.when(F.col("precipitation") == 0, 1)).alias("_zero"),
    )
    cls = F.when(F.col("_max") > 0, "wet").when(F.col("_zero") == F.col("_rows"), "dry")
    return d.select("date_string", cls.alias("weather_class")).where(F.col("weather_class").isNotNull())


def stars_by_rain(reviews: DataFrame, precip: DataFrame) -> DataFrame:
    """Reviews, rated reviews and mean stars on wet, dry and unknown-weather days."""
    days = reviews.groupBy("date_string").agg(
        F.count(F.lit(1)).alias("_n"), F.count("stars").alias("_rated"),
        F.sum(_stars_double()).alias("_sum"),
    )
    j = days.join(day_wetness(precip), "date_string", "left").fillna("unknown", subset=["weather_class"])
    return j.groupBy("weather_class").agg(
        F.sum("_n").alias("reviews"), F.sum("_rated").alias("rated_reviews"),
        (F.sum("_sum") / F.sum("_rated")).alias("avg_stars"),
    )


def state_city_review_rollup(business: DataFrame, reviews: DataFrame) -> DataFrame:
    """Reviews and mean stars per (state, city), per state and in total."""
    per = reviews_per_business(reviews)
    j = city_key(business).join(per, "business_id")
    r = j.rollup("state", "city").agg(
        F.sum("reviews").alias("reviews"),
        (F.sum("stars_sum") / F.sum("rated_reviews")).alias("avg_stars"),
        F.grouping_id().alias("_g"),
    )
    level = F.when(F.col("_g") == 0, "city").when(F.col("_g") == 1, "state").otherwise("total")
    return r.select(level.alias("level"), "state", "city", "reviews", "avg_stars")


def business_yearly_activity(reviews: DataFrame, tips: DataFrame) -> DataFrame:
    """Reviews and tips per business and calendar year."""
    r = reviews.groupBy("business_id", F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("reviews")).withColumn("tips", F.lit(0).cast("bigint"))
    t = tips.groupBy("business_id", F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("tips")).withColumn("reviews", F.lit(0).cast("bigint"))
    return r.unionByName(t).groupBy("business_id", "year").agg(
        F.sum("reviews").alias("reviews"), F.sum("tips").alias("tips")
    )


def users_without_activity(users: DataFrame, reviews: DataFrame, tips: DataFrame) -> DataFrame:
    """Users who wrote neither a review nor a tip, with their greatest declared review count."""
    u = users.groupBy("user_id").agg(F.max("review_count").alias("declared_review_count"))
    active = reviews.select("user_id").unionByName(tips.select("user_id")).where(
        F.col("user_id").isNotNull()).distinct()
    return u.join(active, "user_id", "left_anti")


def listed_friends(users: DataFrame) -> DataFrame:
    """user_id, friend_id: listed friendships (None, empty items and self left out), as often as they are listed."""
    items = users.select("user_id", F.explode(split_list("friends")).alias("friend_id"))
    return items.where(
        (F.col("friend_id") != "None") & (F.col("friend_id") != F.col("user_id"))
        & F.col("user_id").isNotNull()
    )


def friend_pairs(users: DataFrame) -> DataFrame:
    """``listed_friends``, each once."""
    return listed_friends(users).distinct()


def friend_degree(users: DataFrame) -> DataFrame:
    """Listed friends per user, how many list the user back, and how many are unknown users."""
    pairs = friend_pairs(users)
    back = pairs.select(F.col("friend_id").alias("user_id"), F.col("user_id").alias("friend_id")) \
        .withColumn("_mutual", F.lit(1))
    known = users.select(F.col("user_id").alias("friend_id")).distinct().withColumn("_known", F.lit(1))
    j = pairs.join(back, ["user_id", "friend_id"], "left").join(known, "friend_id", "left")
    per = j.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("friends"),
        F.count("_mutual").alias("mutual"),
        F.count(F.when(F.col("_known").isNull(), 1)).alias("unknown"),
    )
    everyone = users.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    return everyone.join(per, "user_id", "left").fillna(0, subset=["friends", "mutual", "unknown"])


def review_length_by_stars(reviews: DataFrame) -> DataFrame:
    """Per star rating (null included): reviews, reviews with text, mean and longest length."""
    n = F.when(F.col("text_length") > 0, F.col("text_length"))
    return reviews.groupBy("stars").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count(n).alias("with_text"),
        F.avg(n.cast("double")).alias("avg_chars"),
        F.max(n).alias("max_chars"),
    )


def reviewer_first_review_lag(users: DataFrame, reviews: DataFrame) -> DataFrame:
    """Whole days (rounded down) from each user's joining time to their first review."""
    joined = users.select("user_id", parse_timestamp("member_since").alias("_t")).where(
        F.col("_t").isNotNull()).groupBy("user_id").agg(F.min("_t").alias("joined"))
    first = reviews.groupBy("user_id").agg(F.min("date").alias("first_review"))
    j = joined.join(first, "user_id")
    secs = F.expr("timestampdiff(SECOND, joined, first_review)")
    return j.select("user_id", "joined", "first_review",
                    F.floor(secs / F.lit(86400)).cast("int").alias("lag_days"))


def reviewer_retention(reviews: DataFrame) -> DataFrame:
    """Of the users whose first review was in a year, how many wrote one in each later year."""
    years = reviews.groupBy("user_id").agg(F.collect_set(F.year("date")).alias("years"))
    active = years.select(F.array_min("years").alias("cohort"), F.explode("years").alias("year")).groupBy(
        "cohort", (F.col("year") - F.col("cohort")).alias("years_later")).agg(F.count(F.lit(1)).alias("active_users"))
    # Everyone is active in the first year, so that is the size of the cohort.
    users = F.max("active_users").over(Window.partitionBy("cohort"))
    return active.select("cohort", "years_later", users.alias("cohort_users"), "active_users",
                         (F.col("active_users") / users).alias("retention"))


def repeat_reviewers(reviews: DataFrame) -> DataFrame:
    """(user, business) pairs with two or more reviews and the spread of their ratings."""
    g = reviews.groupBy("user_id", "business_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.min("stars").alias("min_stars"), F.max("stars").alias("max_stars"),
    )
    return g.where(F.col("reviews") >= 2)


def busiest_review_days(reviews: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` days by review count (ties kept) and the largest one-business share of each."""
    per_biz = reviews.groupBy("date_string", "business_id").agg(F.count(F.lit(1)).alias("_b"))
    days = per_biz.groupBy("date_string").agg(
        F.sum("_b").alias("reviews"), F.max("_b").alias("_top_b")
    )
    counts = days.groupBy("reviews").agg(F.count(F.lit(1)).alias("_members")).withColumn("_all", F.lit(0))
    ranks = rank_within(["_all"], "reviews", counts, top).drop("_all")
    return days.join(ranks, "reviews").select(
        "date_string", "reviews", "rank", (F.col("_top_b") / F.col("reviews")).alias("top_business_share")
    )


def review_edits(reviews: DataFrame) -> DataFrame:
    """Reviews re-sent with a later date (edits): how the rating moved from first to latest version.

    Input: clean review rows, versions included.  One row per id with at
    least two distinct dates: versions (distinct dates), first and latest
    date, and the stars at each (the highest non-null stars among rows sharing
    that date).  Aggregated per (id, date) first, so copies collapse per task.
    """
    per_date = reviews.where(F.col("id").isNotNull()).groupBy("id", "date").agg(
        F.max("stars").alias("_stars"))
    per_id = per_date.groupBy("id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.min_by("_stars", "date").alias("first_stars"),
        F.max_by("_stars", "date").alias("last_stars"),
    )
    return per_id.where(F.col("versions") >= 2)


# ---------------------------------------------------------------- from a feed root


def _reviews(spark: SparkSession, root: str) -> DataFrame:
    return latest_review_facts(ods.ods_review(read_feed(spark, root, "review")))


def _tips(spark: SparkSession, root: str) -> DataFrame:
    return ods.split_tips(read_feed(spark, root, "tip"))[0]  # without serial ids, which no report uses


def business_rating_from_reviews_query(spark: SparkSession, root: str) -> DataFrame:
    return business_rating_from_reviews(read_feed(spark, root, "business"), _reviews(spark, root))


def user_activity_reconcile_query(spark: SparkSession, root: str) -> DataFrame:
    return user_activity_reconcile(read_feed(spark, root, "users"), _reviews(spark, root), _tips(spark, root))


def top_businesses_per_city_query(spark: SparkSession, root: str) -> DataFrame:
    return top_businesses_per_city(read_feed(spark, root, "business"), _reviews(spark, root))


def category_counts_query(spark: SparkSession, root: str) -> DataFrame:
    return category_counts(read_feed(spark, root, "business"), _reviews(spark, root))


def checkin_counts_query(spark: SparkSession, root: str) -> DataFrame:
    return checkin_counts(read_feed(spark, root, "checkin"))


def checkin_hour_of_week_query(spark: SparkSession, root: str) -> DataFrame:
    return checkin_hour_of_week(read_feed(spark, root, "checkin"))


def elite_years_query(spark: SparkSession, root: str) -> DataFrame:
    return elite_years(read_feed(spark, root, "users"))


def monthly_business_rating_trend_query(spark: SparkSession, root: str) -> DataFrame:
    return monthly_business_rating_trend(_reviews(spark, root))


def open_hours_per_week_query(spark: SparkSession, root: str) -> DataFrame:
    return open_hours_per_week(read_feed(spark, root, "business"))


def parking_attributes_query(spark: SparkSession, root: str) -> DataFrame:
    return parking_attributes(read_feed(spark, root, "business"))


def _weather(spark: SparkSession, root: str):
    return (ods.ods_temperature(read_feed(spark, root, "temperature")),
            ods.ods_precipitation(read_feed(spark, root, "precipitation")))


def daily_review_weather_query(spark: SparkSession, root: str) -> DataFrame:
    return daily_review_weather(_reviews(spark, root), *_weather(spark, root))


def stars_by_rain_query(spark: SparkSession, root: str) -> DataFrame:
    return stars_by_rain(_reviews(spark, root), ods.ods_precipitation(read_feed(spark, root, "precipitation")))


def state_city_review_rollup_query(spark: SparkSession, root: str) -> DataFrame:
    return state_city_review_rollup(read_feed(spark, root, "business"), _reviews(spark, root))


def business_yearly_activity_query(spark: SparkSession, root: str) -> DataFrame:
    return business_yearly_activity(_reviews(spark, root), _tips(spark, root))


def users_without_activity_query(spark: SparkSession, root: str) -> DataFrame:
    return users_without_activity(read_feed(spark, root, "users"), _reviews(spark, root), _tips(spark, root))


def friend_degree_query(spark: SparkSession, root: str) -> DataFrame:
    return friend_degree(read_feed(spark, root, "users"))


def review_length_by_stars_query(spark: SparkSession, root: str) -> DataFrame:
    return review_length_by_stars(_reviews(spark, root))


def reviewer_first_review_lag_query(spark: SparkSession, root: str) -> DataFrame:
    return reviewer_first_review_lag(read_feed(spark, root, "users"), _reviews(spark, root))


def repeat_reviewers_query(spark: SparkSession, root: str) -> DataFrame:
    return repeat_reviewers(_reviews(spark, root))


def reviewer_retention_query(spark: SparkSession, root: str) -> DataFrame:
    return reviewer_retention(_reviews(spark, root))


def review_edits_query(spark: SparkSession, root: str) -> DataFrame:
    return review_edits(ods.ods_review(read_feed(spark, root, "review")))


def busiest_review_days_query(spark: SparkSession, root: str) -> DataFrame:
    return busiest_review_days(_reviews(spark, root))


# ---------------------------------------------------------------- reference SQL (DuckDB)

LATEST_REVIEWS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM ({ods.ODS_REVIEW_SQL}) WHERE id IS NOT NULL),
m AS (SELECT *, max(date) OVER (PARTITION BY id) AS _top FROM d),
t AS (SELECT * EXCLUDE (_top) FROM m WHERE date = _top),
c AS (SELECT *, count(*) OVER (PARTITION BY id) AS _n FROM t)
SELECT * EXCLUDE (_n) FROM c WHERE _n = 1
"""

_R = f"r AS ({LATEST_REVIEWS_SQL})"
_TIPS = f"tips AS ({ods.ODS_TIP_SQL})"
_BIZ = "b AS (SELECT DISTINCT ON (business_id) * FROM business)"
_CITY = (r"bc AS (SELECT business_id, state, lower(regexp_replace(city, '^\s+|\s+$', '', 'g')) AS city "
         "FROM (SELECT DISTINCT ON (business_id) * FROM business))")

BUSINESS_RATING_FROM_REVIEWS_SQL = f"""
WITH {_R}, {_BIZ},
per AS (SELECT business_id, count(*) AS reviews, count(stars) AS rated,
               sum(CAST(stars AS DOUBLE)) AS s FROM r GROUP BY business_id)
SELECT b.business_id, coalesce(per.reviews, 0) AS reviews, coalesce(per.rated, 0) AS rated_reviews,
       per.s / per.rated AS avg_stars, b.review_count AS declared_review_count, b.stars AS declared_stars
FROM b LEFT JOIN per ON b.business_id = per.business_id
"""

USER_ACTIVITY_RECONCILE_SQL = f"""
WITH {_R}, {_TIPS},
u AS (SELECT user_id, max(review_count) AS d FROM users GROUP BY user_id),
rr AS (SELECT user_id, count(*) AS n FROM r GROUP BY user_id),
tt AS (SELECT user_id, count(*) AS n FROM tips GROUP BY user_id)
SELECT u.user_id, coalesce(rr.n, 0) AS reviews, coalesce(tt.n, 0) AS tips,
       u.d AS declared_review_count, u.d - coalesce(rr.n, 0) AS gap
FROM u LEFT JOIN rr ON u.user_id = rr.user_id LEFT JOIN tt ON u.user_id = tt.user_id
"""

TOP_BUSINESSES_PER_CITY_SQL = f"""
WITH {_R}, {_CITY},
per AS (SELECT business_id, count(*) AS n FROM r GROUP BY business_id),
x AS (SELECT bc.state, bc.city, bc.business_id, coalesce(per.n, 0) AS reviews
      FROM bc LEFT JOIN per ON bc.business_id = per.business_id
      WHERE bc.state IS NOT NULL AND bc.city IS NOT NULL),
k AS (SELECT *, CAST(rank() OVER (PARTITION BY state, city ORDER BY reviews DESC) AS INTEGER) AS rank FROM x)
SELECT state, city, business_id, reviews, rank FROM k WHERE rank <= 10
"""

CATEGORY_COUNTS_SQL = f"""
WITH {_R}, {_BIZ},
bc AS (SELECT DISTINCT business_id, unnest(list_distinct({q.split_items('categories')})) AS category FROM b),
per AS (SELECT business_id, count(*) AS n FROM r GROUP BY business_id)
SELECT category, count(*) AS businesses, CAST(coalesce(sum(per.n), 0) AS BIGINT) AS reviews
FROM bc LEFT JOIN per ON bc.business_id = per.business_id
GROUP BY category
"""

_CHECKIN_TIMES = f"""
ct AS (
  SELECT business_id, {q.ts('item')} AS ts
  FROM (SELECT business_id, unnest({q.split_items('date')}) AS item FROM (SELECT DISTINCT * FROM checkin))
)
"""

CHECKIN_COUNTS_SQL = f"""
WITH {_CHECKIN_TIMES}
SELECT business_id, count(*) AS checkins, min(ts) AS first_checkin, max(ts) AS last_checkin
FROM ct WHERE ts IS NOT NULL GROUP BY business_id
"""

CHECKIN_HOUR_OF_WEEK_SQL = f"""
WITH {_CHECKIN_TIMES}
SELECT CAST(isodow(ts) AS INTEGER) AS day_of_week, CAST(hour(ts) AS INTEGER) AS hour,
       count(*) AS checkins, count(DISTINCT business_id) AS businesses
FROM ct WHERE ts IS NOT NULL GROUP BY 1, 2
"""

_ELITE_MENDED = ("regexp_replace(regexp_replace(',' || array_to_string("
                 + q.split_items("elite") + ", ',') || ',', ',20,20,', ',2020,', 'g'), "
                 "',20,20,', ',2020,', 'g')")

ELITE_YEARS_SQL = f"""
WITH f AS (SELECT user_id, max(fans) AS fans FROM users GROUP BY user_id),
y AS (
  SELECT DISTINCT user_id, CAST(item AS INTEGER) AS year
  FROM (SELECT user_id, unnest(string_split({_ELITE_MENDED}, ',')) AS item FROM users)
  WHERE regexp_matches(item, '^[0-9]{{4}}$')
)
SELECT y.year, count(*) AS elite_users, avg(CAST(f.fans AS DOUBLE)) AS avg_fans
FROM y JOIN f ON y.user_id = f.user_id GROUP BY y.year
"""

MONTHLY_BUSINESS_RATING_TREND_SQL = f"""
WITH {_R},
m AS (SELECT business_id, strftime(date, '%Y-%m') AS month, count(*) AS reviews,
             count(stars) AS rated, sum(CAST(stars AS DOUBLE)) AS s
      FROM r WHERE business_id IS NOT NULL GROUP BY 1, 2)
SELECT business_id, month, reviews, s / rated AS avg_stars,
       sum(s) OVER w / sum(rated) OVER w AS cumulative_avg_stars
FROM m WINDOW w AS (PARTITION BY business_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

_HOURS_RE = r"'^(\d{1,2}):(\d{1,2})-(\d{1,2}):(\d{1,2})$'"


def _minutes_sql(day: str) -> str:
    t = f"hours.{day}"

    def part(i: int) -> str:
        return f"CAST(regexp_extract({t}, {_HOURS_RE}, {i}) AS INTEGER)"

    s = f"({part(1)} * 60 + {part(2)})"
    e = f"({part(3)} * 60 + {part(4)})"
    return (f"CASE WHEN {t} IS NULL OR NOT regexp_matches({t}, {_HOURS_RE}) THEN 0 "
            f"WHEN {s} = 0 AND {e} = 0 THEN 1440 WHEN {e} < {s} THEN {e} - {s} + 1440 ELSE {e} - {s} END")


OPEN_HOURS_PER_WEEK_SQL = f"""
WITH {_BIZ}
SELECT business_id,
       CAST({" + ".join(f"(CASE WHEN hours.{d} IS NULL THEN 0 ELSE 1 END)" for d in WEEKDAYS)} AS INTEGER)
         AS open_days,
       ({" + ".join(_minutes_sql(d) for d in WEEKDAYS)}) / 60.0 AS weekly_hours
FROM b WHERE hours IS NOT NULL
"""


def _parking_sql(kind: str) -> str:
    v = rf"regexp_extract(attributes.BusinessParking, '''{kind}''\s*:\s*(True|False|None)', 1)"
    return f"CASE WHEN {v} = 'True' THEN true WHEN {v} = 'False' THEN false END AS {kind}"


PARKING_ATTRIBUTES_SQL = f"""
WITH {_BIZ}
SELECT business_id, {", ".join(_parking_sql(k) for k in PARKING_KINDS)}
FROM b WHERE starts_with({q.trimmed('attributes.BusinessParking')}, '{{')
"""

_WEATHER_CTES = f"""
ods_temperature AS ({ods.ODS_TEMPERATURE_SQL}),
ods_precipitation AS ({ods.ODS_PRECIPITATION_SQL})
"""

DAILY_REVIEW_WEATHER_SQL = f"""
WITH {_R}, {_WEATHER_CTES},
d AS (SELECT date_string, count(*) AS reviews, avg(CAST(stars AS DOUBLE)) AS avg_stars FROM r GROUP BY 1),
t AS (SELECT date, max(max) AS max_temp, min(min) AS min_temp FROM ods_temperature GROUP BY date),
p AS (SELECT date, max(precipitation) AS precipitation FROM ods_precipitation GROUP BY date)
SELECT d.date_string, d.reviews, d.avg_stars, t.max_temp, t.min_temp, p.precipitation
FROM d LEFT JOIN t ON d.date_string = t.date LEFT JOIN p ON d.date_string = p.date
"""

STARS_BY_RAIN_SQL = f"""
WITH {_R}, ods_precipitation AS ({ods.ODS_PRECIPITATION_SQL}),
w AS (SELECT date, CASE WHEN max(precipitation) > 0 THEN 'wet'
                        WHEN count(*) = count(CASE WHEN precipitation = 0 THEN 1 END) THEN 'dry' END AS c
      FROM ods_precipitation GROUP BY date),
x AS (SELECT coalesce(w.c, 'unknown') AS weather_class, r.stars
      FROM r LEFT JOIN w ON r.date_string = w.date)
SELECT weather_class, count(*) AS reviews, count(stars) AS rated_reviews,
       sum(CAST(stars AS DOUBLE)) / count(stars) AS avg_stars
FROM x GROUP BY weather_class
"""

STATE_CITY_REVIEW_ROLLUP_SQL = f"""
WITH {_R}, {_CITY},
x AS (SELECT bc.state, bc.city, r.stars FROM r JOIN bc ON r.business_id = bc.business_id)
SELECT CASE grouping(state, city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'total' END AS level,
       state, city, count(*) AS reviews, sum(CAST(stars AS DOUBLE)) / count(stars) AS avg_stars
FROM x GROUP BY ROLLUP (state, city)
"""

BUSINESS_YEARLY_ACTIVITY_SQL = f"""
WITH {_R}, {_TIPS},
u AS (SELECT business_id, CAST(year(date) AS INTEGER) AS year, 1 AS rv, 0 AS tp FROM r
      UNION ALL SELECT business_id, CAST(year(date) AS INTEGER), 0, 1 FROM tips)
SELECT business_id, year, CAST(sum(rv) AS BIGINT) AS reviews, CAST(sum(tp) AS BIGINT) AS tips
FROM u GROUP BY 1, 2
"""

USERS_WITHOUT_ACTIVITY_SQL = f"""
WITH {_R}, {_TIPS}
SELECT user_id, max(review_count) AS declared_review_count FROM users
WHERE user_id NOT IN (SELECT user_id FROM r WHERE user_id IS NOT NULL)
  AND user_id NOT IN (SELECT user_id FROM tips WHERE user_id IS NOT NULL)
GROUP BY user_id
"""

FRIEND_DEGREE_SQL = f"""
WITH p AS (
  SELECT DISTINCT user_id, friend_id FROM (
    SELECT user_id, unnest({q.split_items('friends')}) AS friend_id FROM users)
  WHERE friend_id <> 'None' AND friend_id <> user_id AND user_id IS NOT NULL
),
known AS (SELECT DISTINCT user_id FROM users),
per AS (
  SELECT p.user_id, count(*) AS friends,
         count(CASE WHEN EXISTS (SELECT 1 FROM p p2 WHERE p2.user_id = p.friend_id AND p2.friend_id = p.user_id)
                    THEN 1 END) AS mutual,
         count(CASE WHEN p.friend_id NOT IN (SELECT user_id FROM known WHERE user_id IS NOT NULL) THEN 1 END)
           AS unknown
  FROM p GROUP BY p.user_id
)
SELECT k.user_id, coalesce(per.friends, 0) AS friends, coalesce(per.mutual, 0) AS mutual,
       coalesce(per.unknown, 0) AS unknown
FROM known k LEFT JOIN per ON k.user_id = per.user_id WHERE k.user_id IS NOT NULL
"""

REVIEW_LENGTH_BY_STARS_SQL = f"""
WITH {_R},
x AS (SELECT stars, CASE WHEN text IS NOT NULL AND text <> '' THEN CAST(length(text) AS INTEGER) END AS n FROM r)
SELECT stars, count(*) AS reviews, count(n) AS with_text, avg(CAST(n AS DOUBLE)) AS avg_chars,
       max(n) AS max_chars
FROM x GROUP BY stars
"""

REVIEWER_FIRST_REVIEW_LAG_SQL = f"""
WITH {_R},
j AS (SELECT user_id, min({q.ts('member_since')}) AS joined FROM users GROUP BY user_id),
f AS (SELECT user_id, min(date) AS first_review FROM r GROUP BY user_id)
SELECT j.user_id, j.joined, f.first_review,
       CAST(floor(date_diff('second', j.joined, f.first_review) / 86400.0) AS INTEGER) AS lag_days
FROM j JOIN f ON j.user_id = f.user_id WHERE j.joined IS NOT NULL
"""

REVIEWER_RETENTION_SQL = f"""
WITH {_R},
c AS (SELECT user_id, CAST(min(year(date)) AS INTEGER) AS cohort FROM r GROUP BY user_id),
n AS (SELECT cohort, count(*) AS cohort_users FROM c GROUP BY cohort)
SELECT c.cohort, CAST(year(r.date) - c.cohort AS INTEGER) AS years_later, any_value(n.cohort_users) AS cohort_users,
       count(DISTINCT r.user_id) AS active_users, count(DISTINCT r.user_id) / any_value(n.cohort_users) AS retention
FROM r JOIN c ON c.user_id = r.user_id JOIN n ON n.cohort = c.cohort GROUP BY 1, 2
"""

REPEAT_REVIEWERS_SQL = f"""
WITH {_R}
SELECT user_id, business_id, count(*) AS reviews, min(date) AS first_date, max(date) AS last_date,
       min(stars) AS min_stars, max(stars) AS max_stars
FROM r GROUP BY user_id, business_id HAVING count(*) >= 2
"""

BUSIEST_REVIEW_DAYS_SQL = f"""
WITH {_R},
pb AS (SELECT date_string, business_id, count(*) AS n FROM r GROUP BY 1, 2),
d AS (SELECT date_string, sum(n) AS reviews, max(n) AS top_n FROM pb GROUP BY 1),
k AS (SELECT *, CAST(rank() OVER (ORDER BY reviews DESC) AS INTEGER) AS rank FROM d)
SELECT date_string, CAST(reviews AS BIGINT) AS reviews, rank, top_n / reviews AS top_business_share
FROM k WHERE rank <= 20
"""

REVIEW_EDITS_SQL = f"""
WITH r AS ({ods.ODS_REVIEW_SQL}),
d AS (SELECT id, date, max(stars) AS s FROM r WHERE id IS NOT NULL GROUP BY id, date),
k AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY date) AS a,
                row_number() OVER (PARTITION BY id ORDER BY date DESC) AS z,
                count(*) OVER (PARTITION BY id) AS n FROM d)
SELECT id, max(n) AS versions, min(date) AS first_date, max(date) AS last_date,
       max(CASE WHEN a = 1 THEN s END) AS first_stars, max(CASE WHEN z = 1 THEN s END) AS last_stars
FROM k WHERE n >= 2 GROUP BY id
"""
