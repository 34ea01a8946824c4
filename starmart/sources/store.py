"""The warehouse store: typed Parquet tables, a quarantine, and load markers.

Layout under the store root::

    <table>/load_id=<id>/part-*.parquet      rows of each load
    _quarantine/<table>/load_id=<id>/...     rejected rows: failed_rule, record (JSON)
    _loads/<table>/load_id=<id>/...          one marker row per completed load

Each table is partitioned by the load that wrote it.  Appending a load
replaces only that load's partition (dynamic partition overwrite), so a load
that stopped part-way is finished by running it again with the same id, and
loads that completed earlier are never touched.  Reading a table returns the
typed columns without the load column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.operators.contracts import COPIES
from starmart.operators.rules import FAILED_RULE
from starmart.schemas import TableSpec
from starmart.session import path_exists, prepare

LOAD_COL = "load_id"
QUARANTINE = "_quarantine"
MARKERS = "_loads"

QUARANTINE_SCHEMA = f"failed_rule string, record string, {LOAD_COL} string"

MARKER_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("input_rows", T.LongType()),
    T.StructField("loaded_rows", T.LongType()),
    T.StructField("rejected_rows", T.LongType()),
    T.StructField("duplicates_dropped", T.LongType()),
])


class ParquetStore:
    """Typed tables under one root folder (local path or any Hadoop file system URI)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = prepare(spark)
        self.root = root.rstrip("/")

    # ------------------------------------------------------------ paths

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def quarantine_path(self, table: str) -> str:
        return f"{self.root}/{QUARANTINE}/{table}"

    def marker_path(self, table: str) -> str:
        return f"{self.root}/{MARKERS}/{table}"

    def _exists(self, path: str) -> bool:
        return path_exists(self.spark, path)

    # ------------------------------------------------------------ tables

    def create_table(self, spec: TableSpec) -> None:
        """Create an empty typed table unless one exists (existing tables are left alone)."""
        if self._exists(self.path(spec.name)):
            return
        schema = T.StructType(spec.schema.fields + [T.StructField(LOAD_COL, T.StringType())])
        (self.spark.createDataFrame([], schema).write.mode("ignore")
         .partitionBy(LOAD_COL).parquet(self.path(spec.name)))

    def create_tables(self, specs) -> None:
        for spec in specs:
            self.create_table(spec)

    def read(self, spec: TableSpec, exclude_load: str | None = None) -> DataFrame:
        """The table's typed rows; ``exclude_load`` leaves one load's partition out."""
        schema = T.StructType(spec.schema.fields + [T.StructField(LOAD_COL, T.StringType())])
        df = self.spark.read.schema(schema).parquet(self.path(spec.name))
        if exclude_load is not None:
            df = df.where(F.col(LOAD_COL) != exclude_load)
        return df.select(*spec.columns)

    def write(self, df: DataFrame, spec: TableSpec, load_id: str, mode: str = "overwrite") -> None:
        """Write one load of a table.

        ``overwrite`` replaces the whole table; ``append`` replaces only the
        partition of ``load_id`` and keeps every other load.
        """
        out = df.select(*spec.columns).withColumn(LOAD_COL, F.lit(load_id))
        write_loads(out, self.path(spec.name), mode)

    def quarantine(self, records: DataFrame, table: str, load_id: str, mode: str = "overwrite") -> None:
        """Keep rejected rows (``as_quarantine_records`` output) under the load's id."""
        out = records.select("failed_rule", "record").withColumn(LOAD_COL, F.lit(load_id))
        write_loads(out, self.quarantine_path(table), mode)

    def load_rows(self, table: str, load_id: str) -> int:
        """Rows a load wrote to a table (read from the Parquet footers of one partition)."""
        df = self.spark.read.schema(f"{LOAD_COL} string").parquet(self.path(table))
        return df.where(F.col(LOAD_COL) == load_id).count()

    def quarantine_rows(self, table: str, load_id: str) -> int:
        return self.read_quarantine(table).where(F.col(LOAD_COL) == load_id).count()

    def read_quarantine(self, table: str) -> DataFrame:
        if not self._exists(self.quarantine_path(table)):
            return self.spark.createDataFrame([], QUARANTINE_SCHEMA)
        return self.spark.read.schema(QUARANTINE_SCHEMA).parquet(self.quarantine_path(table))

    # ------------------------------------------------------------ load markers

    def mark_loaded(self, table: str, load_id: str, stats: dict, mode: str = "overwrite") -> None:
        row = [(table, stats["input_rows"], stats["loaded_rows"], stats["rejected_rows"],
                stats["duplicates_dropped"])]
        df = self.spark.createDataFrame(row, MARKER_SCHEMA).withColumn(LOAD_COL, F.lit(load_id))
        write_loads(df, self.marker_path(table), mode)

    def loaded(self, table: str, load_id: str) -> dict | None:
        """Statistics of a completed load of ``table``, or None if it never completed."""
        if not self._exists(self.marker_path(table)):
            return None
        schema = T.StructType(MARKER_SCHEMA.fields + [T.StructField(LOAD_COL, T.StringType())])
        rows = (self.spark.read.schema(schema).parquet(self.marker_path(table))
                .where(F.col(LOAD_COL) == load_id).limit(1).collect())
        return rows[0].asDict() if rows else None


def create_tables(spark: SparkSession, specs, root: str) -> ParquetStore:
    """Create the typed tables of ``specs`` under ``root``, leaving existing ones alone."""
    store = ParquetStore(spark, root)
    store.create_tables(specs)
    return store


def as_quarantine_records(rejected: DataFrame) -> DataFrame:
    """(failed_rule, record): the rejected row's other columns kept as one JSON text."""
    cols = [c for c in rejected.columns if c not in (FAILED_RULE, COPIES)]
    return rejected.select(
        F.col(FAILED_RULE).alias("failed_rule"),
        F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).alias("record"),
    )


def write_loads(df: DataFrame, path: str, mode: str) -> None:
    """Write rows that carry their load id; ``append`` replaces only the loads among them."""
    if mode not in ("overwrite", "append"):
        raise ValueError("mode must be overwrite or append")
    writer = df.write.partitionBy(LOAD_COL).mode("overwrite")
    if mode == "append":
        writer = writer.option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.option("partitionOverwriteMode", "static")
    writer.parquet(path)
