"""Relational database tables over JDBC: parallel range reads and key-checked appends.

The caller supplies the connection (URL, user, password, driver); nothing is
stored here.  Reads split one table into parallel range scans of a column;
appends check the target's existing keys first and refuse the whole batch if
any key is already present, before a single row is written.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.contracts import conform
from starmart.schemas import TableSpec


@dataclass(frozen=True)
class Connection:
    """Where and how to connect; ``options`` carries any further JDBC options."""

    url: str
    user: str | None = None
    password: str | None = None
    driver: str | None = None
    options: dict[str, str] = field(default_factory=dict)

    def as_options(self) -> dict[str, str]:
        out = {"url": self.url, **self.options}
        if self.user is not None:
            out["user"] = self.user
        if self.password is not None:
            out["password"] = self.password
        if self.driver is not None:
            out["driver"] = self.driver
        return out


def read_jdbc(
    spark: SparkSession,
    conn: Connection,
    table: str,
    partition_column: str | None = None,
    lower: str | int | None = None,
    upper: str | int | None = None,
    partitions: int = 8,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read a whole table; with ``partition_column`` in ``partitions`` parallel range scans.

    The ranges only split the work: rows outside [lower, upper] still land in
    the first or last range, so every row is read exactly once.  Timestamp
    bounds are given as text.
    """
    reader = spark.read.format("jdbc").options(**conn.as_options()).option("dbtable", table) \
        .option("fetchsize", str(fetch_size))
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower)).option("upperBound", str(upper))
                  .option("numPartitions", str(partitions)))
    return reader.load()


def append_jdbc(df: DataFrame, conn: Connection, spec: TableSpec, table: str | None = None,
                batch_size: int = 10_000, partitions: int | None = None) -> None:
    """Append rows to ``table`` (created if absent), matching columns by name.

    Rows are conformed to the spec's types first.  When the spec has a primary
    key, the target's existing keys are read and the append is refused if any
    incoming key is already stored.
    """
    spark = df.sparkSession
    target = table or spec.name
    kept, rejected = conform(df, spec)
    if rejected.limit(1).count():
        raise ValueError(f"rows do not fit the declared types of {target}")
    if spec.primary_key:
        try:
            # Loading resolves the table's schema, which fails while the table is absent.
            existing = read_jdbc(spark, conn, f"(SELECT {spec.primary_key} FROM {target}) keys")
        except (AnalysisException, Py4JJavaError):
            existing = None
        if existing is not None:
            clash = kept.join(existing, spec.primary_key, "left_semi").limit(1).count()
            if clash:
                raise ValueError(f"keys already stored in {target}; nothing appended")
    out = kept if partitions is None else kept.repartition(partitions)
    (out.write.format("jdbc").options(**conn.as_options()).option("dbtable", target)
     .option("batchsize", str(batch_size)).mode("append").save())


def date_bounds(df: DataFrame, col: str) -> tuple[str, str]:
    """Smallest and greatest value of a column as text, for range-partitioned reads."""
    row = df.agg(F.min(col).cast("string"), F.max(col).cast("string")).first()
    return row[0], row[1]
