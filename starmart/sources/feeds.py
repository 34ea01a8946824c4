"""Raw feed tables as Parquet, read with their declared schemas.

A feed root holds one ``<name>.parquet`` per feed: business, users, checkin,
tip, review, temperature and precipitation.  Only the columns a plan uses
are read, because Catalyst prunes the scan to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.schemas import RAW_SCHEMAS
from starmart.session import prepare

FEEDS = tuple(RAW_SCHEMAS)


def feed_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw feed with its declared schema (no inference pass).

    The session is prepared with the package's settings first (see
    ``starmart.session.prepare``).
    """
    prepare(spark)
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(feed_path(root, name))


def read_feeds(spark: SparkSession, root: str, names=FEEDS) -> dict[str, DataFrame]:
    return {n: read_feed(spark, root, n) for n in names}
