"""Full deliveries of a table, of which only the differences are stored.

Rows are dealt by their id into leaves, and leaves into buckets.  A leaf's digest
sums up its rows, so two deliveries differ only where digests do.  The digests of
the stored rows are kept beside them.  A new delivery is read once for its own;
after that only leaves that differ are compared row by row, and only their buckets
are written anew.  The log, written last, names the folder of each bucket: a load
that stops changes nothing, and one that is repeated finds nothing to change.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.plans.incremental import BUCKET, _BatchLog, _read_buckets, _write_buckets, id_bucket
from starmart.session import broadcast_if_small, materialize, prepare

BUCKETS = 64
LEAVES = 1024  # in each bucket

_LEAF = "leaf"
_DIGESTS = f"{_LEAF} int, row_count long, digest decimal(38,0), {BUCKET} int"


class DeliveredTable:
    """The latest full delivery of a table whose ``key`` is never null and names one row."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: str = "id", buckets: int = BUCKETS):
        self.spark = prepare(spark)
        self.root = root.rstrip("/")
        self.schema = schema
        self.key = key
        self.log = _BatchLog(spark, f"{self.root}/_deliveries")
        last = self.log.last()
        self.buckets = last.buckets if last else buckets

    def _folders(self, buckets: list[int] | None = None) -> dict[int, str]:
        last = self.log.last()
        return {b: f for b, f in (last.folders if last else {}).items() if buckets is None or b in buckets}

    def _stored(self, folders: dict[int, str]) -> DataFrame:
        schema = T.StructType([*self.schema.fields, T.StructField(_LEAF, T.IntegerType()), T.StructField(BUCKET, T.IntegerType())])
        return _read_buckets(self.spark, schema, f"{self.root}/rows", folders).where(F.col(self.key).isNotNull())

    def table(self) -> DataFrame:
        """The rows of the latest delivery."""
        return self._stored(self._folders()).select(*self.schema.names)

    def _placed(self, rows: DataFrame) -> DataFrame:
        leaf = F.pmod(F.shiftright(F.xxhash64(self.key), 20), F.lit(LEAVES)).cast("int")
        return rows.select(*self.schema.names, leaf.alias(_LEAF), id_bucket(self.key, self.buckets).alias(BUCKET))

    def _digests(self, placed: DataFrame) -> DataFrame:
        """One row for each leaf; nulls count too, as their places tell rows apart that have the same values."""
        columns = [F.col(f"`{c}`") for c in self.schema.names]
        row = F.xxhash64(*columns, *(c.isNull() for c in columns)).cast("decimal(20,0)")
        return placed.groupBy(_LEAF, BUCKET).agg(F.count(F.lit(1)).alias("row_count"),
                                                 F.sum(row).cast("decimal(38,0)").alias("digest"))

    def load(self, delivery: DataFrame, delivery_id: str) -> DataFrame:
        """Store a delivery; returns ``key``, ``change`` (added, removed or changed) and ``changed_columns``."""
        rows = self._placed(delivery)
        new = materialize(self._digests(rows))
        old = _read_buckets(self.spark, _DIGESTS, f"{self.root}/digests", self._folders()).where(F.col(_LEAF).isNotNull())
        same = [new[c].eqNullSafe(old[c]) for c in (_LEAF, BUCKET, "row_count", "digest")]
        differ = materialize(new.join(old, same[0] & same[1] & same[2] & same[3], "left_anti").select(BUCKET, _LEAF).union(
            old.join(new, same[0] & same[1] & same[2] & same[3], "left_anti").select(BUCKET, _LEAF)).distinct())
        touched = sorted(r[0] for r in differ.select(BUCKET).distinct().collect())
        leaves = broadcast_if_small(differ)
        stored = self._stored(self._folders(touched))
        changes = materialize(self._changes(stored.join(leaves, [BUCKET, _LEAF], "left_semi"),
                                            rows.join(leaves, [BUCKET, _LEAF], "left_semi")))
        if touched:
            folder = uuid.uuid4().hex
            gone = changes.select(self.key)
            came = changes.where("change <> 'removed'").select(self.key)
            applied = stored.join(gone, self.key, "left_anti").unionByName(
                rows.where(F.col(BUCKET).isin(touched)).join(came, self.key, "left_semi"))
            self._write(applied, "rows", folder, touched)
            written = self._stored({b: folder for b in touched})
            self._write(self._digests(written), "digests", folder, touched)
            digests = _read_buckets(self.spark, _DIGESTS, f"{self.root}/digests", {b: folder for b in touched})
            expected = new.where(F.col(BUCKET).isin(touched)).select(*digests.columns)
            if not digests.where(F.col(_LEAF).isNotNull()).exceptAll(expected).isEmpty() or not expected.exceptAll(digests).isEmpty():
                raise RuntimeError(f"{self.root} would not equal delivery {delivery_id}; it stays as it was")
            self.log.record(delivery_id, changes.count(), self.buckets, {b: folder for b in touched})
        return changes

    def _write(self, rows: DataFrame, name: str, folder: str, buckets: list[int]) -> None:
        """Write buckets to a new folder; a marker row gives one without rows a folder as well."""
        nothing = [F.lit(None).cast(f.dataType).alias(f.name) for f in rows.schema.fields if f.name != BUCKET]
        markers = self.spark.createDataFrame([(b,) for b in buckets], f"{BUCKET} int").select(*nothing, BUCKET)
        _write_buckets(rows.unionByName(markers).repartition(BUCKET), f"{self.root}/{name}/{folder}")

    def _changes(self, old: DataFrame, new: DataFrame) -> DataFrame:
        columns = [c for c in sorted(self.schema.names) if c != self.key]
        before, after = (df.select(self.key, F.struct(*(F.col(f"`{c}`") for c in columns)).alias(side))
                         for df, side in ((old, "_old"), (new, "_new")))

        def changed(column: str) -> Column:
            return F.when(~F.col(f"_old.`{column}`").eqNullSafe(F.col(f"_new.`{column}`")), F.lit(column))

        both = F.col("_old").isNotNull() & F.col("_new").isNotNull()
        listed = F.when(both, F.array_compact(F.array(*map(changed, columns)))).otherwise(F.array().cast("array<string>"))
        change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").otherwise("changed")
        return before.join(after, self.key, "full").select(self.key, change.alias("change"), listed.alias(
            "changed_columns")).where((F.col("change") != "changed") | (F.size("changed_columns") > 0))
