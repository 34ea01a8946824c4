"""Erasure: remove everything that a list of users left in staging, store, quarantine and facts.

An erasure has two parts.  First every table is copied without the users'
rows; a report, written last, says that all copies are whole.  Then each table
is replaced by its copy and marked.  A run that stops in the first part has
changed nothing; one that stops in the second is completed by running it again
with the same id, from the copies.  Loads must wait until the erasure is
complete.  The copies are emptied at the end, so that they hold no one's data
when the next erasure comes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions import split_list
from starmart.plans.staging import staged_path
from starmart.schemas import DM_REVIEW, REVIEW, STAGED_SCHEMAS, TIP, USER
from starmart.session import broadcast_if_small, materialize, path_exists, prepare
from starmart.sources.files import read_csv, write_csv
from starmart.sources.store import LOAD_COL, QUARANTINE_SCHEMA, ParquetStore, write_loads

REPORT_SCHEMA = "table_name string, rows_before long, rows_removed long, rows_changed long, rows_after long"
TABLES = (USER, TIP, REVIEW, DM_REVIEW)
NO_FRIENDS = "None"

_CHANGED = "_changed"


@dataclass(frozen=True)
class _Place:
    """A table that holds user ids: in a column, in a list of friends, or in a rejected row's JSON text."""

    name: str
    path: str
    schema: T.StructType | str
    user: Column
    friends: str | None = None
    staged: bool = False

    def read(self, spark: SparkSession) -> DataFrame:
        if self.staged:
            return read_csv(spark, self.path, self.schema)
        return spark.read.schema(self.schema).parquet(self.path)

    def write(self, rows: DataFrame) -> None:
        if self.staged:
            write_csv(rows, self.path)
        else:
            write_loads(rows, self.path, "overwrite")

    def friend_list(self) -> Column:
        return F.get_json_object("record", "$.friends") if self.friends == "record" else F.col(self.friends)

    def with_friends(self, rows: DataFrame, old: Column, new: Column) -> DataFrame:
        """``rows`` with another list of friends where ``new`` is not null."""
        if self.friends == "record":
            def field(value: Column) -> Column:
                text = F.to_json(F.struct(value.alias("friends")))
                return F.substring(text, F.lit(2), F.length(text) - 2)

            new = F.when(new.isNotNull(), F.replace(F.col("record"), field(old), field(new)))
        return rows.withColumn(self.friends, F.coalesce(new, F.col(self.friends)))


def _places(staging_root: str, store: ParquetStore) -> Iterator[_Place]:
    for name in ("user", "tip", "review"):
        yield _Place(f"staged_{name}", staged_path(staging_root, name), STAGED_SCHEMAS[name], F.col("user_id"),
                     "friends" if name == "user" else None, staged=True)
    for spec in TABLES:
        key = "id" if spec is USER else "user_id"
        friends = "friends" if spec is USER else None
        schema = T.StructType([*spec.schema.fields, T.StructField(LOAD_COL, T.StringType())])
        yield _Place(spec.name, store.path(spec.name), schema, F.col(key), friends)
        yield _Place(f"quarantine_{spec.name}", store.quarantine_path(spec.name), QUARANTINE_SCHEMA,
                     F.get_json_object("record", f"$.{key}"), friends and "record")


def _friends_listed(rows: DataFrame, place: _Place, listed: DataFrame) -> DataFrame:
    """The listed ids in each list of friends, which ``_list``, a hash, stands for."""
    friends = place.friend_list()
    return rows.select(F.xxhash64(friends).alias("_list"), F.explode(split_list(friends)).alias("erased")).join(
        listed, "erased", "left_semi")


def _still_named(rows: DataFrame, place: _Place, listed: DataFrame) -> DataFrame:
    """The listed ids found in the rows, as users or as friends."""
    ids = F.array(place.user)
    if place.friends:
        ids = F.concat(ids, split_list(place.friend_list()))
    return rows.select(F.explode(ids).alias("erased")).join(listed, "erased", "left_semi")


def _without(rows: DataFrame, place: _Place, listed: DataFrame) -> DataFrame:
    """The rows that stay, and whether their list of friends changed."""
    kept = rows.join(listed, place.user == F.col("erased"), "left_anti")
    if not place.friends:
        return kept.withColumn(_CHANGED, F.lit(False))
    gone = _friends_listed(kept, place, listed).groupBy("_list").agg(F.collect_set("erased").alias("_gone"))
    friends = place.friend_list()
    joined = kept.withColumn("_list", F.xxhash64(friends)).join(gone, "_list", "left")
    left = F.filter(split_list(friends), lambda friend: ~F.array_contains("_gone", friend))
    shorter = F.when(F.size(left) > 0, F.array_join(left, ", ")).otherwise(NO_FRIENDS)
    changed = F.col("_gone").isNotNull()
    return place.with_friends(joined.withColumn(_CHANGED, changed), friends, F.when(changed, shorter)).select(
        *rows.columns, _CHANGED)


def erase_users(spark: SparkSession, users: DataFrame, staging_root: str, store: ParquetStore,
                erasure_id: str) -> DataFrame:
    """Remove the users whose ids are in the only column of ``users``; returns what became of the store tables.

    Rows about a listed user go, and other users' lists of friends lose the listed ids; all other
    values stay, serial ids included.  Raises if a listed id is left anywhere.
    """
    prepare(spark)
    work = f"{store.root}/_erasures/{erasure_id}"
    listed = broadcast_if_small(materialize(
        users.select(F.col(users.columns[0]).alias("erased")).where("erased is not null").distinct()))
    places = [p for p in _places(staging_root, store)
              if path_exists(spark, p.path) or path_exists(spark, f"{work}/copies/{p.name}")]
    if not path_exists(spark, f"{work}/report/_SUCCESS"):
        _copy(spark, places, listed, work)
    for place in places:
        _once(spark, f"{work}/replaced/{place.name}",
              lambda: place.write(spark.read.parquet(f"{work}/copies/{place.name}").drop(_CHANGED)))
    for place in places:
        if not _still_named(place.read(spark), place, listed).isEmpty():
            raise RuntimeError(f"erased users are still named in {place.path}")
    for place in places:
        copy = f"{work}/copies/{place.name}"
        spark.createDataFrame([], spark.read.parquet(copy).schema).write.mode("overwrite").parquet(copy)
    return spark.read.schema(REPORT_SCHEMA).parquet(f"{work}/report")


def _copy(spark: SparkSession, places: list[_Place], listed: DataFrame, work: str) -> None:
    """Copy every table without the listed users, then write the report, which makes the copies valid."""
    report = []
    for place in places:
        copy, copied = f"{work}/copies/{place.name}", Observation()
        _without(place.read(spark), place, listed).observe(
            copied, F.count(F.lit(1)).alias("rows"), F.count_if(_CHANGED).alias("changed"),
        ).write.mode("overwrite").option("compression", "zstd").parquet(copy)
        if place.name in [spec.name for spec in TABLES]:
            before, after = place.read(spark).count(), copied.get["rows"]
            report.append((place.name, before, before - after, copied.get["changed"], after))
    spark.createDataFrame(report, REPORT_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{work}/report")


def _once(spark: SparkSession, mark: str, step: Callable[[], None]) -> None:
    """Run a step unless an earlier run completed it."""
    if not path_exists(spark, f"{mark}/_SUCCESS"):
        step()
        spark.range(0).write.mode("overwrite").parquet(mark)
