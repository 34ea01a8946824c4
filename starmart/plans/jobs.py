"""Whole jobs: load the store from staged feeds, build the fact table, run end to end.

Contracts a relational store would enforce on insert run here as set
operations before each write: type fit, primary keys (against rows already
stored too, on append) and references to parents loaded earlier.  Rows that
fail are set aside in the store's quarantine with the first rule they broke;
the job goes on.  Parents load before their children.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starmart.operators.contracts import COPIES, collapse_and_check_key, conform, drop_dangling
from starmart.operators.keys import add_surrogate_key, max_key
from starmart.operators.rules import FAILED_RULE
from starmart.plans import checks, mart, ods, staging
from starmart.plans import sql_text as q
from starmart.schemas import (
    ATTRIBUTES,
    BUSINESS,
    CHECKIN,
    DM_REVIEW,
    HOURS,
    ODS_TABLES,
    PRECIPITATION_RAW,
    REVIEW,
    TEMPERATURE_RAW,
    TIP,
    USER,
    WEATHER_PRECIPITATION,
    WEATHER_TEMPERATURE,
)
from starmart.session import broadcast_if_small, materialize, scratch_path
from starmart.sources.feeds import read_feed
from starmart.sources.files import read_csv, write_csv
from starmart.sources.store import ParquetStore, as_quarantine_records

STATS_SCHEMA = ("table_name string, input_rows bigint, loaded_rows bigint, "
                "rejected_rows bigint, duplicates_dropped bigint")


def _reason(df: DataFrame, rule: str) -> DataFrame:
    return df.withColumn(FAILED_RULE, F.lit(rule)) if FAILED_RULE not in df.columns else df


def _counted(rows: DataFrame, seen: Observation) -> DataFrame:
    """``rows``, of which ``seen`` tells how many copies they stand for once they are written."""
    copies = F.col(COPIES) - 1 if COPIES in rows.columns else F.lit(0)
    return rows.observe(seen, F.sum(copies).alias("dropped"))


class _Loader:
    """Loads the nine store tables of one load id, parents first."""

    def __init__(self, spark: SparkSession, store: ParquetStore, load_id: str, mode: str, tables=None):
        self.spark = spark
        self.tables = set(tables) if tables is not None else None
        self.store = store
        self.load_id = load_id
        self.mode = mode
        self.stats: list[tuple] = []

    def _existing(self, spec) -> DataFrame | None:
        """The rows of earlier loads, or None where there are none to compare with."""
        if self.mode == "append":
            stored = self.store.read(spec, exclude_load=self.load_id)
            return None if stored.isEmpty() else stored
        return None

    def _finish(self, spec, input_df: DataFrame, kept: DataFrame, rejected: list[DataFrame], stored: int = 0) -> None:
        """Write kept rows and the quarantine, then record the load's statistics.

        Copies are counted by the writes themselves; ``stored`` more rows were left out as already stored.
        """
        written = Observation()
        self.store.write(_counted(kept, written), spec, self.load_id, self.mode)
        quarantined = [Observation() for _ in rejected]
        quarantine = reduce(DataFrame.unionByName, (
            as_quarantine_records(_counted(part, seen)) for part, seen in zip(rejected, quarantined)))
        self.store.quarantine(quarantine, spec.name, self.load_id, self.mode)
        stats = {
            "input_rows": input_df.count(),
            "loaded_rows": self.store.load_rows(spec.name, self.load_id),
            "rejected_rows": self.store.quarantine_rows(spec.name, self.load_id),
            "duplicates_dropped": stored + sum(seen.get["dropped"] or 0 for seen in (written, *quarantined)),
        }
        self.store.mark_loaded(spec.name, self.load_id, stats, self.mode)
        self.stats.append((spec.name, *stats.values()))

    def _done(self, spec) -> bool:
        """True when this load id already completed the table (a rerun skips it)."""
        if self.tables is not None and spec.name not in self.tables:
            return True
        found = self.store.loaded(spec.name, self.load_id) if self.mode == "append" else None
        if found:
            self.stats.append((spec.name, found["input_rows"], found["loaded_rows"],
                               found["rejected_rows"], found["duplicates_dropped"]))
        return bool(found)

    # ------------------------------------------------------------ natural-key tables

    def natural_key_table(self, spec, input_df: DataFrame, kept: DataFrame, rejected: list[DataFrame],
                          parents: list[tuple[str, DataFrame]] = ()) -> None:
        if self._done(spec):
            return
        kept, type_rejected = conform(kept, spec)
        rejected = rejected + [type_rejected]
        kept, key_rejected = collapse_and_check_key(kept, "id")
        rejected.append(key_rejected)
        existing = self._existing(spec)
        if existing is not None:
            # A snapshot: this load's own write must not count as already stored.
            stored = broadcast_if_small(materialize(
                existing.select(F.col("id").alias("_stored")).join(kept, F.col("_stored") == F.col("id"), "left_semi").distinct()))
            rejected.append(_reason(kept.join(stored, F.col("id") == F.col("_stored"), "left_semi"), "id already stored"))
            kept = kept.join(stored, F.col("id") == F.col("_stored"), "left_anti")
        if parents:
            kept, dangling = drop_dangling(kept, *zip(*parents), "id")
            rejected.append(dangling)
        self._finish(spec, input_df, kept, rejected)

    # ------------------------------------------------------------ serial-keyed tables

    def serial_table(self, spec, input_df: DataFrame, build, parents: list[tuple[str, DataFrame]] = ()) -> None:
        """``build(start, stored)`` returns numbered kept rows, rejected frames and how many rows were stored before."""
        if self._done(spec):
            return
        existing = self._existing(spec)
        kept, rejected, known = build(1 if existing is None else max_key(existing) + 1, existing)
        if parents:
            kept, dangling = drop_dangling(kept, *zip(*parents), "id")
            rejected = rejected + [dangling]
        self._finish(spec, input_df, kept, rejected, known)


def _numbered(rows: DataFrame, spec, order, start: int, stored: DataFrame | None, bounded: bool = False):
    """Conform rows to the spec, leave out those already stored, and give the rest dense serial ids from ``start``."""
    kept, rejected = conform(rows, spec)
    known = 0
    if stored is not None:
        new = materialize(kept.exceptAll(stored.select(*kept.columns)))
        known = kept.count() - new.count()
        kept = new
    return add_surrogate_key(kept, order, start=start, bounded=bounded), [rejected], known


def run_ods(
    spark: SparkSession,
    staged: dict[str, DataFrame],
    store: ParquetStore,
    load_id: str = "initial",
    mode: str = "overwrite",
    tables=None,
) -> DataFrame:
    """Clean, type, key-check and write the nine store tables; returns per-table statistics.

    ``staged`` maps business, attributes, hours, checkin, review, tip, user,
    temperature and precipitation to staged DataFrames.  ``mode="append"``
    keeps earlier loads, continues serial ids after them, refuses keys that
    are already stored, and skips tables this ``load_id`` already completed,
    so rerunning a load that stopped part-way finishes it without duplicates.
    ``tables`` limits the load to the named tables (parents must be loaded).
    """
    store.create_tables(ODS_TABLES)
    job = _Loader(spark, store, load_id, mode, tables)
    _load_all(spark, store, job, staged)
    order = {spec.name: i for i, spec in enumerate(ODS_TABLES)}
    return spark.createDataFrame(sorted(job.stats, key=lambda row: order[row[0]]), STATS_SCHEMA)


def _in_parallel(tasks, workers: int) -> None:
    """Run independent table loads as concurrent Spark jobs; re-raise the first failure."""
    if workers <= 1:
        for task in tasks:
            task()
        return
    with ThreadPoolExecutor(max_workers=workers) as pool:
        for future in [pool.submit(t) for t in tasks]:
            future.result()


def _load_all(spark: SparkSession, store: ParquetStore, job: "_Loader", staged: dict[str, DataFrame],
              workers: int = 4) -> None:
    """Parents first (business and user together), then all children and weather together.

    Tables without a dependency between them are independent Spark jobs, so
    they are submitted concurrently; the scheduler interleaves their tasks,
    which keeps executors busy while small tables commit.
    """
    business_in = staged["business"]
    users_in = staged["user"]
    _in_parallel([
        lambda: job.natural_key_table(BUSINESS, business_in, ods.typed_business(business_in), []),
        lambda: job.natural_key_table(USER, users_in, ods.typed_users(users_in), []),
    ], workers)

    businesses = store.read(BUSINESS).select("id")
    users = store.read(USER).select("id")
    by_business = [("business_id", businesses)]

    checkin_in = staged["checkin"]
    hours_in = staged["hours"]
    attributes_in = staged["attributes"]
    tip_in = staged["tip"]
    review_in = staged["review"]
    temp_in = staged["temperature"]
    precip_in = staged["precipitation"]

    def build_tip(start, stored):
        kept, rejected = ods.split_tips(tip_in)
        numbered, type_rejected, known = _numbered(
            kept, TIP, ["business_id", "user_id", "date", "compliment_count", "text"], start, stored)
        return numbered, [rejected] + type_rejected, known

    def build_precip(start, stored):
        typed = ods.typed_precipitation(precip_in)
        over = _reason(typed.where(F.col("_amount_overflow")).drop("_amount_overflow"),
                       "precipitation does not fit")
        typed = typed.where(~F.col("_amount_overflow")).drop("_amount_overflow")
        numbered, rejected, known = _numbered(
            typed, WEATHER_PRECIPITATION, ["date", "precipitation", "precipitation_normal"], start, stored, bounded=True)
        return numbered, rejected + [over], known

    def load_review():
        kept, rule_rejected = ods.split_reviews(review_in)
        job.natural_key_table(REVIEW, review_in, kept, [rule_rejected], by_business + [("user_id", users)])

    _in_parallel([
        load_review,
        lambda: job.serial_table(TIP, tip_in, build_tip, by_business + [("user_id", users)]),
        lambda: job.serial_table(CHECKIN, checkin_in, lambda s, stored: _numbered(
            checkin_in.select("business_id", "date"), CHECKIN, ["business_id", "date"], s, stored), by_business),
        lambda: job.serial_table(HOURS, hours_in, lambda s, stored: _numbered(
            ods.hours_rows(hours_in), HOURS, ["business_id", *HOURS.columns[2:]], s, stored), by_business),
        lambda: job.serial_table(ATTRIBUTES, attributes_in, lambda s, stored: _numbered(
            ods.attribute_rows(attributes_in), ATTRIBUTES, ["business_id", *ATTRIBUTES.columns[2:]], s, stored),
            by_business),
        lambda: job.serial_table(WEATHER_TEMPERATURE, temp_in, lambda s, stored: _numbered(
            ods.typed_temperature(temp_in), WEATHER_TEMPERATURE,
            ["date", "min", "max", "normal_min", "normal_max"], s, stored, bounded=True)),
        lambda: job.serial_table(WEATHER_PRECIPITATION, precip_in, build_precip),
    ], workers)


def run_mart(
    spark: SparkSession,
    store: ParquetStore,
    mode: str = "overwrite",
    load_id: str = "initial",
    day_from: str = "precipitation",
) -> DataFrame:
    """Build the fact table from the stored review and weather tables, check it, write it.

    Repeated weather days are reported (they multiply fact rows), and the
    five references of every fact row are checked against the store before
    the write; a dangling reference fails the job.  ``append`` refuses a
    load id whose fact rows are already stored.  Returns the written rows.
    """
    store.create_table(DM_REVIEW)
    review = store.read(REVIEW).select(*[c for c in REVIEW.columns if c != "text"])
    temp = store.read(WEATHER_TEMPERATURE)
    precip = store.read(WEATHER_PRECIPITATION)
    # Five checks and the write read the facts, which are narrow beside the reviews.
    fact = materialize(mart.review_mart(review, temp, precip, day_from))

    repeated = checks.repeated_days({"temperature": temp, "precipitation": precip})
    repeated.write.mode("overwrite").parquet(f"{store.root}/_reports/repeated_weather_days")

    parents = {
        "review": store.read(REVIEW), "business": store.read(BUSINESS), "user": store.read(USER),
        "weather_temperature": temp, "weather_precipitation": precip,
    }
    dangling = checks.mart_reference_violations(fact, parents).limit(1).collect()
    if dangling:
        raise ValueError(f"fact rows reference missing parents: {dangling}")
    if mode == "append":
        # Reviews whose facts another load already wrote are refused, so no
        # row is added twice; rerunning this load id replaces its own rows.
        stored = materialize(store.read(DM_REVIEW, exclude_load=load_id).select("review_id")
                             .where(F.col("review_id").isNotNull()).distinct())
        fact = fact.join(stored, "review_id", "left_anti").select(*DM_REVIEW.columns)
    store.write(fact, DM_REVIEW, load_id, mode)
    rows = store.load_rows(DM_REVIEW.name, load_id)
    store.mark_loaded(DM_REVIEW.name, load_id, {
        "input_rows": rows, "loaded_rows": rows, "rejected_rows": 0, "duplicates_dropped": 0}, mode)
    return store.read(DM_REVIEW)


def staged_inputs(spark: SparkSession, staging_root: str, weather_root: str) -> dict[str, DataFrame]:
    """Staged folders plus the two weather feeds (external CSV inputs with a header)."""
    out = {name: staging.read_staged(spark, staging_root, name) for name in staging.STAGED_FROM}
    out["temperature"] = read_csv(spark, f"{weather_root.rstrip('/')}/temperature", TEMPERATURE_RAW)
    out["precipitation"] = read_csv(spark, f"{weather_root.rstrip('/')}/precipitation", PRECIPITATION_RAW)
    return out


def run_warehouse(
    spark: SparkSession,
    feeds: dict[str, DataFrame],
    staging_root: str,
    store_root: str,
    load_id: str = "initial",
    mode: str = "overwrite",
) -> DataFrame:
    """Raw feeds to staged folders to store tables to the fact table, in one run.

    Weather feeds are staged as external CSV inputs beside the other folders.
    Every step replaces or re-finishes its own output, so a second run with the
    same inputs gives the same store and fact rows.
    """
    staging.run_staging(spark, feeds, staging_root)
    weather_root = f"{staging_root.rstrip('/')}/weather"
    write_csv(feeds["temperature"], f"{weather_root}/temperature")
    write_csv(feeds["precipitation"], f"{weather_root}/precipitation")
    store = ParquetStore(spark, store_root)
    run_ods(spark, staged_inputs(spark, staging_root, weather_root), store, load_id, mode)
    return run_mart(spark, store, mode, load_id)


# ---------------------------------------------------------------- from a feed root


def raw_inputs(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The store load's inputs taken straight from raw feeds (staging changes no value)."""
    feeds = {n: read_feed(spark, root, n) for n in
             ("business", "users", "checkin", "tip", "review", "temperature", "precipitation")}
    staged = staging.staged_frames(feeds)
    staged["temperature"] = feeds["temperature"]
    staged["precipitation"] = feeds["precipitation"]
    return staged


def run_ods_query(spark: SparkSession, root: str) -> DataFrame:
    store = ParquetStore(spark, scratch_path(spark, "store"))
    return run_ods(spark, raw_inputs(spark, root), store)


def run_mart_query(spark: SparkSession, root: str) -> DataFrame:
    store = ParquetStore(spark, scratch_path(spark, "store"))
    run_ods(spark, raw_inputs(spark, root), store)
    return run_mart(spark, store)


def run_warehouse_query(spark: SparkSession, root: str) -> DataFrame:
    feeds = {n: read_feed(spark, root, n) for n in
             ("business", "users", "checkin", "tip", "review", "temperature", "precipitation")}
    return run_warehouse(spark, feeds, scratch_path(spark, "staging"), scratch_path(spark, "store"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

LOADED_CTES = f"""
ob AS ({ods.ODS_BUSINESS_SQL}),
obd AS (SELECT DISTINCT * FROM ob),
lb AS (SELECT * FROM obd WHERE id IS NOT NULL AND id IN (
         SELECT id FROM obd WHERE id IS NOT NULL GROUP BY id HAVING count(*) = 1)),
ou AS ({ods.ODS_USERS_SQL}),
oud AS (SELECT DISTINCT * FROM ou),
lu AS (SELECT * FROM oud WHERE id IS NOT NULL AND id IN (
         SELECT id FROM oud WHERE id IS NOT NULL GROUP BY id HAVING count(*) = 1)),
oc AS ({ods.ODS_CHECKIN_SQL}),
lc AS (SELECT * FROM oc WHERE business_id IS NULL OR business_id IN (SELECT id FROM lb)),
oh AS ({ods.ODS_HOURS_SQL}),
lh AS (SELECT * FROM oh WHERE business_id IS NULL OR business_id IN (SELECT id FROM lb)),
oa AS ({ods.ODS_ATTRIBUTES_SQL}),
la AS (SELECT * FROM oa WHERE business_id IS NULL OR business_id IN (SELECT id FROM lb)),
ot AS ({ods.ODS_TIP_SQL}),
lt AS (SELECT * FROM ot WHERE (business_id IS NULL OR business_id IN (SELECT id FROM lb))
                          AND (user_id IS NULL OR user_id IN (SELECT id FROM lu))),
orv AS (SELECT * FROM ({ods.ODS_REVIEW_SQL})
        WHERE NOT ({q.too_long('id')} OR {q.too_long('business_id')} OR {q.too_long('user_id')})),
ord AS (SELECT DISTINCT * FROM orv),
rk AS (SELECT * FROM ord WHERE id IS NOT NULL AND id IN (
         SELECT id FROM ord WHERE id IS NOT NULL GROUP BY id HAVING count(*) = 1)),
lr AS (SELECT * FROM rk WHERE (business_id IS NULL OR business_id IN (SELECT id FROM lb))
                          AND (user_id IS NULL OR user_id IN (SELECT id FROM lu))),
ltp AS ({ods.ODS_TEMPERATURE_SQL}),
lpp AS ({ods.ODS_PRECIPITATION_SQL})
"""


def _stats_row(name: str, source: str, loaded: str, distinct_of: str | None, kept_of: str | None) -> str:
    dup = f"(SELECT count(*) FROM {kept_of}) - (SELECT count(*) FROM {distinct_of})" if distinct_of else "0"
    return f"""
SELECT '{name}' AS table_name, (SELECT count(*) FROM {source}) AS input_rows,
       (SELECT count(*) FROM {loaded}) AS loaded_rows,
       (SELECT count(*) FROM {source}) - (SELECT count(*) FROM {loaded}) - ({dup}) AS rejected_rows,
       {dup} AS duplicates_dropped
"""


RUN_ODS_SQL = f"WITH {LOADED_CTES} " + "\nUNION ALL\n".join([
    _stats_row("business", "business", "lb", "obd", "ob"),
    _stats_row("user", "users", "lu", "oud", "ou"),
    _stats_row("checkin", "checkin", "lc", None, None),
    _stats_row("hours", "business", "lh", None, None),
    _stats_row("attributes", "business", "la", None, None),
    _stats_row("tip", "tip", "lt", None, None),
    _stats_row("review", "review", "lr", "ord", "orv"),
    _stats_row("weather_temperature", "temperature", "ltp", None, None),
    _stats_row("weather_precipitation", "precipitation", "lpp", None, None),
])

RUN_MART_SQL = f"""
WITH {LOADED_CTES},
bridge AS (SELECT t.id AS weather_temp_id, p.date AS date, p.id AS weather_precip_id
           FROM ltp t LEFT JOIN lpp p ON t.date = p.date)
SELECT r.id AS review_id, r.business_id, r.user_id, b.weather_temp_id, b.weather_precip_id,
       r.date_string AS date, r.cool, r.funny, r.stars, r.useful
FROM lr r LEFT JOIN bridge b ON r.date_string = b.date
"""

RUN_WAREHOUSE_SQL = RUN_MART_SQL
