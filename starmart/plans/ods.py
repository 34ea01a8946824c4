"""Store (ODS) tables: staged feeds cleaned, typed and keyed.

Each function takes the staged or raw feed as a DataFrame and returns the
typed table.  Rows that would break the store's declared types are left out
here and reported by ``conform_violations``; key checks happen in the load job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import (
    decimal_overflow,
    lenient_decimal,
    lenient_int,
    parse_timestamp,
)
from starmart.operators.columns import rename_columns
from starmart.operators.contracts import conform
from starmart.operators.keys import add_surrogate_key
from starmart.plans import sql_text as q
from starmart.operators.rules import Rule, apply_rules, not_containing_any, not_in, not_like_any, not_null
from starmart.schemas import (
    ATTRIBUTE_FIELDS,
    ATTRIBUTES,
    BUSINESS,
    CHECKIN,
    COMPLIMENT_FIELDS,
    HOURS,
    USER,
    WEATHER_PRECIPITATION,
    WEATHER_TEMPERATURE,
    WEEKDAYS,
)
from starmart.sources.feeds import read_feed

# Tip business ids that are fragments of split text lines, not ids: LIKE patterns
# (two prefixes and one exact value), then exact values.
TIP_DENIED_PATTERNS = ("Corr%", "Donu%", "BOO")
TIP_DENIED_VALUES = ("And", "Wells")

# Lower-case vowels that never occur in a timestamp text.
VOWELS = ("a", "e", "i", "o", "u")


# ---------------------------------------------------------------- business, users


def typed_business(staged: DataFrame) -> DataFrame:
    """Business scalar columns renamed to the store's names, not yet narrowed."""
    return staged.select(
        F.col("business_id").alias("id"), "address", "categories", "city", "is_open",
        "latitude", "longitude", "name", "postal_code", "review_count", "stars", "state",
    )


def ods_business(staged: DataFrame) -> DataFrame:
    """Business rows that fit the store: id renamed, numbers narrowed, long text refused."""
    kept, _ = conform(typed_business(staged), BUSINESS)
    return kept


def typed_users(staged: DataFrame) -> DataFrame:
    """User rows renamed, with the joining time parsed strictly (bad text gives null)."""
    return rename_columns(staged, {"user_id": "id"}).select(
        "id", "name", "review_count",
        parse_timestamp("member_since").alias("member_since"), "average_stars", "cool", "fans",
        "funny", "useful", "elite", "friends", *COMPLIMENT_FIELDS,
    )


def ods_users(staged: DataFrame) -> DataFrame:
    """User rows that fit the store: counters as int, average stars as decimal(4,3)."""
    kept, _ = conform(typed_users(staged), USER)
    return kept


# ---------------------------------------------------------------- serial-keyed tables


def ods_checkin(staged: DataFrame, start: int = 1) -> DataFrame:
    """Check-in rows with a serial id ordered by (business_id, date)."""
    kept, _ = conform(staged.select("business_id", "date"), CHECKIN)
    return add_surrogate_key(kept, ["business_id", "date"], start=start)


def hours_rows(business: DataFrame) -> DataFrame:
    """The seven weekday texts of each business row in week order (staged or raw input)."""
    if "hours" in business.columns:
        return business.select("business_id", *[F.col(f"hours.{d}").alias(d) for d in WEEKDAYS])
    return business.select("business_id", *WEEKDAYS)


def ods_hours(business: DataFrame, start: int = 1) -> DataFrame:
    """One row per business row with its weekday texts and a serial id."""
    kept, _ = conform(hours_rows(business), HOURS)
    return add_surrogate_key(kept, ["business_id", *WEEKDAYS], start=start)


def attribute_rows(business: DataFrame) -> DataFrame:
    """The 39 attribute texts of each business row (staged or raw input)."""
    if "attributes" in business.columns:
        return business.select(
            "business_id", *[F.col(f"attributes.{a}").alias(a) for a in ATTRIBUTE_FIELDS]
        )
    return business.select("business_id", *ATTRIBUTE_FIELDS)


def ods_attributes(business: DataFrame, start: int = 1) -> DataFrame:
    """One row per business row with its unparsed attribute texts and a serial id."""
    kept, _ = conform(attribute_rows(business), ATTRIBUTES)
    return add_surrogate_key(kept, ["business_id", *ATTRIBUTE_FIELDS], start=start)


# ---------------------------------------------------------------- tips


def tip_rules(denied_patterns=TIP_DENIED_PATTERNS, denied_values=TIP_DENIED_VALUES) -> list[Rule]:
    """Tip cleaning rules, in the order a rejected row is labelled."""
    return [
        not_null("business_id"),
        not_null("user_id"),
        not_null("compliment_count"),
        not_null("date"),
        not_containing_any("business_id", [" "], "business_id has space"),
        not_containing_any("user_id", [" "], "user_id has space"),
        Rule(
            "business_id denied",
            not_like_any("business_id", denied_patterns, "").keep
            & not_in("business_id", denied_values, "").keep,
        ),
    ]


def cast_tips(staged: DataFrame) -> DataFrame:
    """Tips with the date parsed strictly and the count cast leniently, raw text alongside."""
    return staged.select(
        "business_id", "user_id",
        parse_timestamp("date").alias("date"),
        lenient_int("compliment_count").alias("compliment_count"),
        "text",
        F.col("date").alias("_raw_date"),
        F.col("compliment_count").alias("_raw_count"),
    )


def split_tips(staged: DataFrame, **deny) -> tuple[DataFrame, DataFrame]:
    """Cast first, then split tips into kept (typed) and rejected (raw values plus rule)."""
    kept, rejected = apply_rules(cast_tips(staged), tip_rules(**deny))
    kept = kept.select("business_id", "user_id", "date", "compliment_count", "text")
    rejected = rejected.select(
        "user_id", "business_id", "text", F.col("_raw_date").alias("date"),
        F.col("_raw_count").alias("compliment_count"), "failed_rule",
    )
    return kept, rejected


def ods_tip(staged: DataFrame, start: int = 1, **deny) -> DataFrame:
    """Clean tips numbered in (business_id, user_id, date, compliment_count, text) order."""
    kept, _ = split_tips(staged, **deny)
    return add_surrogate_key(
        kept, ["business_id", "user_id", "date", "compliment_count", "text"], start=start
    )


def tip_rule_rejections(staged: DataFrame) -> DataFrame:
    """Tips the cleaning rules set aside, raw values plus the first rule failed."""
    return split_tips(staged)[1]


# ---------------------------------------------------------------- reviews


def review_rules() -> list[Rule]:
    """Review cleaning rules on the raw text, in the order a rejected row is labelled."""
    return [
        not_null("user_id"),
        not_null("date"),
        not_null("business_id"),
        not_containing_any("business_id", [" "], "business_id has space"),
        not_containing_any("user_id", [" "], "user_id has space"),
        not_containing_any("date", ["."], "date has point"),
        Rule("date length", F.length("date") == 19),
        not_containing_any("date", VOWELS, "date has vowel"),
        Rule("date invalid", parse_timestamp("date").isNotNull()),
    ]


def cast_reviews(clean: DataFrame) -> DataFrame:
    """Typed review columns from rows that passed the rules.

    The rules guarantee an exact ``yyyy-MM-dd HH:mm:ss`` text on a real day, so
    the day key is cut straight from the text.
    """
    date = F.col("date")
    return clean.select(
        F.col("review_id").alias("id"), "business_id", "user_id",
        parse_timestamp("date").alias("date"),
        lenient_int("cool").alias("cool"),
        lenient_int("funny").alias("funny"),
        lenient_decimal("stars", 3, 2).alias("stars"),
        lenient_int("useful").alias("useful"),
        F.concat(F.substring(date, 1, 4), F.substring(date, 6, 2), F.substring(date, 9, 2)).alias("date_string"),
        "text",
    )


def split_reviews(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Filter on the raw text first, then cast: (typed kept rows, raw rejected rows)."""
    kept, rejected = apply_rules(staged, review_rules())
    rejected = rejected.select(
        "review_id", "user_id", "business_id", "stars", "useful", "funny", "cool", "text",
        "date", "failed_rule",
    )
    return cast_reviews(kept), rejected


def ods_review(staged: DataFrame) -> DataFrame:
    """Clean, typed reviews with the ``yyyyMMdd`` day key; repeated rows stay."""
    return split_reviews(staged)[0]


def review_rule_rejections(staged: DataFrame) -> DataFrame:
    """Reviews the cleaning rules set aside, raw values plus the first rule failed."""
    return split_reviews(staged)[1]


# ---------------------------------------------------------------- weather


def typed_temperature(staged: DataFrame) -> DataFrame:
    return staged.select("date", "min", "max", "normal_min", "normal_max")


def ods_temperature(staged: DataFrame, start: int = 1) -> DataFrame:
    """Daily temperatures, normals as decimal(5,2), numbered in day order.

    A daily series holds about one row per calendar day, so it is numbered by
    one ranking window.
    """
    kept, _ = conform(typed_temperature(staged), WEATHER_TEMPERATURE)
    return add_surrogate_key(kept, ["date", "min", "max", "normal_min", "normal_max"], start=start,
                             bounded=True)


def typed_precipitation(staged: DataFrame) -> DataFrame:
    """Amount text cast leniently; a number too large for decimal(5,3) is flagged."""
    return staged.select(
        "date",
        lenient_decimal("precipitation", 5, 3).alias("precipitation"),
        "precipitation_normal",
        decimal_overflow("precipitation", 5, 3).alias("_amount_overflow"),
    )


def ods_precipitation(staged: DataFrame, start: int = 1) -> DataFrame:
    """Daily precipitation, trace and missing marks as null, numbered in day order."""
    typed = typed_precipitation(staged)
    typed = typed.where(~F.col("_amount_overflow")).drop("_amount_overflow")
    kept, _ = conform(typed, WEATHER_PRECIPITATION)
    return add_surrogate_key(kept, ["date", "precipitation", "precipitation_normal"], start=start,
                             bounded=True)


# ---------------------------------------------------------------- from a feed root


def ods_business_query(spark: SparkSession, root: str) -> DataFrame:
    return ods_business(read_feed(spark, root, "business"))


def ods_users_query(spark: SparkSession, root: str) -> DataFrame:
    return ods_users(read_feed(spark, root, "users"))


def ods_checkin_query(spark: SparkSession, root: str) -> DataFrame:
    return ods_checkin(read_feed(spark, root, "checkin"))


def ods_hours_query(spark: SparkSession, root: str) -> DataFrame:
    return ods_hours(read_feed(spark, root, "business"))


def ods_attributes_query(spark: SparkSession, root: str) -> DataFrame:
    return ods_attributes(read_feed(spark, root, "business"))


def ods_tip_query(spark: SparkSession, root: str) -> DataFrame:
    return ods_tip(read_feed(spark, root, "tip"))


def ods_review_query(spark: SparkSession, root: str) -> DataFrame:
    return ods_review(read_feed(spark, root, "review"))


def ods_temperature_query(spark: SparkSession, root: str) -> DataFrame:
    return ods_temperature(read_feed(spark, root, "temperature"))


def ods_precipitation_query(spark: SparkSession, root: str) -> DataFrame:
    return ods_precipitation(read_feed(spark, root, "precipitation"))


def tip_rule_rejections_query(spark: SparkSession, root: str) -> DataFrame:
    return tip_rule_rejections(read_feed(spark, root, "tip"))


def review_rule_rejections_query(spark: SparkSession, root: str) -> DataFrame:
    return review_rule_rejections(read_feed(spark, root, "review"))


# ---------------------------------------------------------------- reference SQL (DuckDB)


_BUSINESS_VARCHAR = ["business_id", "address", "categories", "city", "name", "postal_code", "state"]

BUSINESS_VIOLATION_SQL = " OR ".join(
    [q.int_bad("is_open", "SMALLINT"), q.int_bad("review_count", "SMALLINT"),
     q.dbl_dec_bad("stars", 3, 2), q.dbl_dec_bad("latitude", 19, 16),
     q.dbl_dec_bad("longitude", 19, 16)]
    + [q.too_long(c) for c in _BUSINESS_VARCHAR]
)

ODS_BUSINESS_SQL = f"""
SELECT business_id AS id, address, categories, city, CAST(is_open AS SMALLINT) AS is_open,
       {q.dbl_dec('latitude', 19, 16)} AS latitude, {q.dbl_dec('longitude', 19, 16)} AS longitude,
       name, postal_code, CAST(review_count AS SMALLINT) AS review_count,
       {q.dbl_dec('stars', 3, 2)} AS stars, state
FROM business
WHERE NOT ({BUSINESS_VIOLATION_SQL})
"""

_USER_COUNTERS = ["review_count", "cool", "fans", "funny", "useful", *COMPLIMENT_FIELDS]

USER_VIOLATION_SQL = " OR ".join(
    [q.int_bad(c, "INTEGER") for c in _USER_COUNTERS]
    + [q.dbl_dec_bad("average_stars", 4, 3), q.too_long("user_id"), q.too_long("name")]
)

ODS_USERS_SQL = f"""
SELECT user_id AS id, name, CAST(review_count AS INTEGER) AS review_count,
       {q.ts('member_since')} AS member_since, {q.dbl_dec('average_stars', 4, 3)} AS average_stars,
       CAST(cool AS INTEGER) AS cool, CAST(fans AS INTEGER) AS fans, CAST(funny AS INTEGER) AS funny,
       CAST(useful AS INTEGER) AS useful, elite, friends,
       {", ".join(f"CAST({c} AS INTEGER) AS {c}" for c in COMPLIMENT_FIELDS)}
FROM users
WHERE NOT ({USER_VIOLATION_SQL})
"""

ODS_CHECKIN_SQL = f"""
SELECT {q.ordered_key(['business_id', 'date'])} AS id, business_id, date
FROM checkin WHERE NOT coalesce({q.too_long('business_id')}, false)
"""

ODS_HOURS_SQL = f"""
WITH h AS (
  SELECT business_id, {", ".join(f'hours.{d} AS "{d}"' for d in WEEKDAYS)} FROM business
)
SELECT {q.ordered_key(['business_id', *WEEKDAYS])} AS id, business_id, {q.quoted(WEEKDAYS)}
FROM h WHERE NOT coalesce({" OR ".join(q.too_long(f'"{c}"') for c in ['business_id', *WEEKDAYS])}, false)
"""

ODS_ATTRIBUTES_SQL = f"""
WITH a AS (
  SELECT business_id, {", ".join(f'attributes.{f} AS "{f}"' for f in ATTRIBUTE_FIELDS)} FROM business
)
SELECT {q.ordered_key(['business_id', *ATTRIBUTE_FIELDS])} AS id, business_id, {q.quoted(ATTRIBUTE_FIELDS)}
FROM a WHERE NOT coalesce({q.too_long('business_id')}, false)
"""

TIP_CAST_SQL = f"""
SELECT business_id, user_id, {q.ts('date')} AS date,
       {q.lenient_int('compliment_count')} AS compliment_count, text,
       date AS raw_date, compliment_count AS raw_count
FROM tip
"""

TIP_FAILED_RULE_SQL = """
CASE
  WHEN business_id IS NULL THEN 'business_id null'
  WHEN user_id IS NULL THEN 'user_id null'
  WHEN compliment_count IS NULL THEN 'compliment_count null'
  WHEN date IS NULL THEN 'date null'
  WHEN contains(business_id, ' ') THEN 'business_id has space'
  WHEN contains(user_id, ' ') THEN 'user_id has space'
  WHEN business_id LIKE 'Corr%' OR business_id LIKE 'Donu%' OR business_id LIKE 'BOO'
       OR business_id IN ('And', 'Wells') THEN 'business_id denied'
END
"""

ODS_TIP_SQL = f"""
WITH c AS ({TIP_CAST_SQL}), k AS (
  SELECT business_id, user_id, date, compliment_count, text FROM c
  WHERE ({TIP_FAILED_RULE_SQL}) IS NULL
)
SELECT {q.ordered_key(['business_id', 'user_id', 'date', 'compliment_count', 'text'])} AS id, * FROM k
"""

TIP_RULE_REJECTIONS_SQL = f"""
WITH c AS ({TIP_CAST_SQL})
SELECT user_id, business_id, text, raw_date AS date, raw_count AS compliment_count,
       {TIP_FAILED_RULE_SQL} AS failed_rule
FROM c WHERE ({TIP_FAILED_RULE_SQL}) IS NOT NULL
"""

REVIEW_FAILED_RULE_SQL = f"""
CASE
  WHEN user_id IS NULL THEN 'user_id null'
  WHEN date IS NULL THEN 'date null'
  WHEN business_id IS NULL THEN 'business_id null'
  WHEN contains(business_id, ' ') THEN 'business_id has space'
  WHEN contains(user_id, ' ') THEN 'user_id has space'
  WHEN contains(date, '.') THEN 'date has point'
  WHEN length(date) <> 19 THEN 'date length'
  WHEN regexp_matches(date, '[aeiou]') THEN 'date has vowel'
  WHEN ({q.ts('date')}) IS NULL THEN 'date invalid'
END
"""

ODS_REVIEW_SQL = f"""
SELECT review_id AS id, business_id, user_id, {q.ts('date')} AS date,
       {q.lenient_int('cool')} AS cool, {q.lenient_int('funny')} AS funny,
       {q.lenient_dec('stars', 3, 2)} AS stars, {q.lenient_int('useful')} AS useful,
       strftime({q.ts('date')}, '%Y%m%d') AS date_string, text
FROM review WHERE ({REVIEW_FAILED_RULE_SQL}) IS NULL
"""

REVIEW_RULE_REJECTIONS_SQL = f"""
SELECT review_id, user_id, business_id, stars, useful, funny, cool, text, date,
       {REVIEW_FAILED_RULE_SQL} AS failed_rule
FROM review WHERE ({REVIEW_FAILED_RULE_SQL}) IS NOT NULL
"""

ODS_TEMPERATURE_SQL = f"""
WITH t AS (
  SELECT date, min, max, {q.dbl_dec('normal_min', 5, 2)} AS normal_min,
         {q.dbl_dec('normal_max', 5, 2)} AS normal_max
  FROM temperature
  WHERE NOT ({q.dbl_dec_bad('normal_min', 5, 2)} OR {q.dbl_dec_bad('normal_max', 5, 2)}
             OR coalesce({q.too_long('date')}, false))
)
SELECT {q.ordered_key(['date', 'min', 'max', 'normal_min', 'normal_max'])} AS id, * FROM t
"""

ODS_PRECIPITATION_SQL = f"""
WITH p AS (
  SELECT date, {q.lenient_dec('precipitation', 5, 3)} AS precipitation,
         {q.dbl_dec('precipitation_normal', 5, 3)} AS precipitation_normal
  FROM precipitation
  WHERE NOT (coalesce({q.number_overflows('precipitation', 5, 3)}, false)
             OR {q.dbl_dec_bad('precipitation_normal', 5, 3)} OR coalesce({q.too_long('date')}, false))
)
SELECT {q.ordered_key(['date', 'precipitation', 'precipitation_normal'])} AS id, * FROM p
"""
