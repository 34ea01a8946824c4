"""Data-quality reports run before loading: types, keys, references and weather gaps.

Every report aggregates before it joins, so a key carried by a third of all
rows reaches the join as a single row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.contracts import conform, foreign_key_violations, primary_key_violations, type_violations
from starmart.plans import mart, ods
from starmart.plans import sql_text as q
from starmart.schemas import ATTRIBUTES, BUSINESS, CHECKIN, COMPLIMENT_FIELDS, HOURS, USER
from starmart.sources.feeds import read_feed


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def conform_violations(business: DataFrame, users: DataFrame) -> DataFrame:
    """One row per (row, column) of business or user input that does not fit its store type."""
    b = type_violations(ods.typed_business(business), BUSINESS, "id", "business",
                        names={"id": "business_id"})
    u = type_violations(ods.typed_users(users), USER, "id", "user", names={"id": "user_id"})
    return b.unionByName(u)


def key_violations(tables: dict[str, DataFrame], key: str = "id") -> DataFrame:
    """Null or repeated natural keys per table: table_name, key_value, rows, distinct_rows."""
    return _union([
        primary_key_violations(df, key).select(
            F.lit(name).alias("table_name"), "key_value", "rows", "distinct_rows")
        for name, df in tables.items()
    ])


# (child table, child column, parent table) references checked before loading.
ODS_REFERENCES = [
    ("checkin", "business_id", "business"),
    ("hours", "business_id", "business"),
    ("attributes", "business_id", "business"),
    ("tip", "business_id", "business"),
    ("tip", "user_id", "user"),
    ("review", "business_id", "business"),
    ("review", "user_id", "user"),
]


def reference_violations(tables: dict[str, DataFrame], references=ODS_REFERENCES) -> DataFrame:
    """Dangling references: child_table, child_column, missing_id, child_rows."""
    return _union([
        foreign_key_violations(tables[child], col, tables[parent], "id").select(
            F.lit(child).alias("child_table"), F.lit(col).alias("child_column"),
            "missing_id", "child_rows")
        for child, col, parent in references
    ])


# Fact column -> store table holding its parent ids.
MART_REFERENCES = {
    "review_id": "review",
    "business_id": "business",
    "user_id": "user",
    "weather_temp_id": "weather_temperature",
    "weather_precip_id": "weather_precipitation",
}


def mart_reference_violations(fact: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """Fact references without a parent row: child_column, missing_id (as text), fact_rows."""
    out = []
    for col, table in MART_REFERENCES.items():
        child = fact.select(F.col(col).cast("string").alias(col))
        parent = parents[table].select(F.col("id").cast("string").alias("id"))
        out.append(
            foreign_key_violations(child, col, parent, "id").select(
                F.lit(col).alias("child_column"), "missing_id",
                F.col("child_rows").alias("fact_rows"))
        )
    return _union(out)


def repeated_days(series: dict[str, DataFrame]) -> DataFrame:
    """Days occurring more than once per daily series: series, date, rows, distinct_rows."""
    return _union([
        primary_key_violations(df, "date").select(
            F.lit(name).alias("series"), F.col("key_value").alias("date"), "rows", "distinct_rows")
        for name, df in series.items()
    ])


def days_without_weather(review: DataFrame, temp: DataFrame, precip: DataFrame) -> DataFrame:
    """Review days lacking a temperature reading, a precipitation reading or both.

    Reviews are counted per day before the joins, and the weather sides are
    distinct days, so every join input has at most one row per day.
    """
    days = review.groupBy("date_string").agg(F.count(F.lit(1)).alias("reviews"))
    t = temp.select(F.col("date").alias("date_string")).distinct().withColumn("has_temperature", F.lit(True))
    p = precip.select(F.col("date").alias("date_string")).distinct().withColumn("has_precipitation", F.lit(True))
    joined = days.join(t, "date_string", "left").join(p, "date_string", "left").fillna(
        False, subset=["has_temperature", "has_precipitation"]
    )
    return joined.where(~(F.col("has_temperature") & F.col("has_precipitation"))).select(
        "date_string", "reviews", "has_temperature", "has_precipitation"
    )


# ---------------------------------------------------------------- from a feed root


def conform_violations_query(spark: SparkSession, root: str) -> DataFrame:
    return conform_violations(read_feed(spark, root, "business"), read_feed(spark, root, "users"))


def primary_key_violations_query(spark: SparkSession, root: str) -> DataFrame:
    return key_violations({
        "business": ods.ods_business(read_feed(spark, root, "business")),
        "user": ods.ods_users(read_feed(spark, root, "users")),
        "review": ods.ods_review(read_feed(spark, root, "review")),
    })


def _ods_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The store's rows before they get serial ids, which no reference names."""
    business = read_feed(spark, root, "business")
    return {
        "business": ods.ods_business(business),
        "user": ods.ods_users(read_feed(spark, root, "users")),
        "checkin": conform(read_feed(spark, root, "checkin"), CHECKIN)[0],
        "hours": conform(ods.hours_rows(business), HOURS)[0],
        "attributes": conform(ods.attribute_rows(business), ATTRIBUTES)[0],
        "tip": ods.split_tips(read_feed(spark, root, "tip"))[0],
        "review": ods.ods_review(read_feed(spark, root, "review")),
    }


def foreign_key_violations_query(spark: SparkSession, root: str) -> DataFrame:
    return reference_violations(_ods_tables(spark, root))


def mart_foreign_key_violations_query(spark: SparkSession, root: str) -> DataFrame:
    review = ods.ods_review(read_feed(spark, root, "review"))
    temp = ods.ods_temperature(read_feed(spark, root, "temperature"))
    precip = ods.ods_precipitation(read_feed(spark, root, "precipitation"))
    parents = {
        "review": review,
        "business": ods.ods_business(read_feed(spark, root, "business")),
        "user": ods.ods_users(read_feed(spark, root, "users")),
        "weather_temperature": temp,
        "weather_precipitation": precip,
    }
    return mart_reference_violations(mart.review_mart(review, temp, precip), parents)


def repeated_weather_days_query(spark: SparkSession, root: str) -> DataFrame:
    return repeated_days({
        "temperature": read_feed(spark, root, "temperature"),
        "precipitation": read_feed(spark, root, "precipitation"),
    })


def review_days_without_weather_query(spark: SparkSession, root: str) -> DataFrame:
    return days_without_weather(
        ods.ods_review(read_feed(spark, root, "review")),
        read_feed(spark, root, "temperature"),
        read_feed(spark, root, "precipitation"),
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)


def _violation_rows(table: str, id_col: str, checks: list[tuple[str, str]]) -> str:
    parts = [
        f"SELECT '{table}' AS table_name, {id_col} AS row_id, '{col}' AS column_name, "
        f"CAST({col} AS VARCHAR) AS bad_value FROM {'business' if table == 'business' else 'users'} "
        f"WHERE {cond}"
        for col, cond in checks
    ]
    return "\nUNION ALL\n".join(parts)


_BUSINESS_CHECKS = [
    ("is_open", q.int_bad("is_open", "SMALLINT")),
    ("review_count", q.int_bad("review_count", "SMALLINT")),
    ("latitude", q.dbl_dec_bad("latitude", 19, 16)),
    ("longitude", q.dbl_dec_bad("longitude", 19, 16)),
    ("stars", q.dbl_dec_bad("stars", 3, 2)),
] + [(c, q.too_long(c)) for c in ["business_id", "address", "categories", "city", "name",
                                    "postal_code", "state"]]

_USER_CHECKS = [
    (c, q.int_bad(c, "INTEGER"))
    for c in ["review_count", "cool", "fans", "funny", "useful", *COMPLIMENT_FIELDS]
] + [("average_stars", q.dbl_dec_bad("average_stars", 4, 3)),
     ("user_id", q.too_long("user_id")), ("name", q.too_long("name"))]

CONFORM_VIOLATIONS_SQL = (
    _violation_rows("business", "business_id", _BUSINESS_CHECKS)
    + "\nUNION ALL\n"
    + _violation_rows("user", "user_id", _USER_CHECKS)
)


def _key_stats_sql(table: str, source_sql: str) -> str:
    return f"""
SELECT '{table}' AS table_name, a.id AS key_value, a.rows, d.distinct_rows
FROM (SELECT id, count(*) AS rows FROM ({source_sql}) GROUP BY id) a
JOIN (SELECT id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM ({source_sql})) GROUP BY id) d
  ON a.id IS NOT DISTINCT FROM d.id
WHERE a.id IS NULL OR a.rows > 1
"""


PRIMARY_KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join([
    _key_stats_sql("business", ods.ODS_BUSINESS_SQL),
    _key_stats_sql("user", ods.ODS_USERS_SQL),
    _key_stats_sql("review", ods.ODS_REVIEW_SQL),
])

_ODS_CTES = f"""
ods_business AS ({ods.ODS_BUSINESS_SQL}),
ods_users AS ({ods.ODS_USERS_SQL}),
ods_checkin AS ({ods.ODS_CHECKIN_SQL}),
ods_hours AS ({ods.ODS_HOURS_SQL}),
ods_attributes AS ({ods.ODS_ATTRIBUTES_SQL}),
ods_tip AS ({ods.ODS_TIP_SQL}),
ods_review AS ({ods.ODS_REVIEW_SQL})
"""


def _dangling_sql(child: str, col: str, parent: str) -> str:
    return f"""
SELECT '{child}' AS child_table, '{col}' AS child_column, {col} AS missing_id, count(*) AS child_rows
FROM ods_{child} WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT id FROM ods_{parent} WHERE id IS NOT NULL)
GROUP BY {col}
"""


FOREIGN_KEY_VIOLATIONS_SQL = f"WITH {_ODS_CTES} " + "\nUNION ALL\n".join(
    _dangling_sql(c, col, "users" if p == "user" else p) for c, col, p in ODS_REFERENCES
)

_MART_PARENT_VIEWS = {
    "review_id": "ods_review",
    "business_id": "ods_business",
    "user_id": "ods_users",
    "weather_temp_id": "ods_temperature",
    "weather_precip_id": "ods_precipitation",
}

MART_FOREIGN_KEY_VIOLATIONS_SQL = f"""
WITH fact AS ({mart.REVIEW_MART_SQL}),
ods_business AS ({ods.ODS_BUSINESS_SQL}),
ods_users AS ({ods.ODS_USERS_SQL}),
ods_review AS ({ods.ODS_REVIEW_SQL}),
ods_temperature AS ({ods.ODS_TEMPERATURE_SQL}),
ods_precipitation AS ({ods.ODS_PRECIPITATION_SQL})
""" + "\nUNION ALL\n".join(
    f"""SELECT '{col}' AS child_column, CAST({col} AS VARCHAR) AS missing_id, count(*) AS fact_rows
FROM fact WHERE {col} IS NOT NULL
  AND CAST({col} AS VARCHAR) NOT IN (SELECT CAST(id AS VARCHAR) FROM {view} WHERE id IS NOT NULL)
GROUP BY {col}"""
    for col, view in _MART_PARENT_VIEWS.items()
)


def _repeated_sql(series: str) -> str:
    return f"""
SELECT '{series}' AS series, a.date, a.rows, d.distinct_rows
FROM (SELECT date, count(*) AS rows FROM {series} GROUP BY date) a
JOIN (SELECT date, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM {series}) GROUP BY date) d
  ON a.date IS NOT DISTINCT FROM d.date
WHERE a.date IS NULL OR a.rows > 1
"""


REPEATED_WEATHER_DAYS_SQL = _repeated_sql("temperature") + "\nUNION ALL\n" + _repeated_sql("precipitation")

REVIEW_DAYS_WITHOUT_WEATHER_SQL = f"""
WITH ods_review AS ({ods.ODS_REVIEW_SQL}),
days AS (SELECT date_string, count(*) AS reviews FROM ods_review GROUP BY date_string),
flags AS (
  SELECT date_string, reviews,
         date_string IN (SELECT date FROM temperature WHERE date IS NOT NULL) AS has_temperature,
         date_string IN (SELECT date FROM precipitation WHERE date IS NOT NULL) AS has_precipitation
  FROM days
)
SELECT * FROM flags WHERE NOT (has_temperature AND has_precipitation)
"""
