"""Latest-version resolution for records that are re-sent after edits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import repartition_by


def latest_versions(df: DataFrame, key: str = "id", version: str = "date") -> DataFrame:
    """One row per key: the row with the greatest ``version``.

    Exact copies count once.  When two different rows share the greatest
    version of a key, the key is left out, since neither can be preferred.
    Null keys are left out.  The result does not depend on how the input was
    split or ordered, and resolving it again changes nothing.

    Rows are hashed on the key once; that partitioning serves the copy removal
    (the key is one of the row's columns) and the per-key window.
    """
    candidates = repartition_by(df.where(F.col(key).isNotNull()), key).dropDuplicates()
    w = Window.partitionBy(key)
    top = candidates.withColumn("_top", F.max(version).over(w)).where(F.col(version) == F.col("_top"))
    counted = top.withColumn("_n", F.count(F.lit(1)).over(w))
    return counted.where(F.col("_n") == 1).drop("_top", "_n")


def latest_candidates(df: DataFrame, key: str = "id", version: str = "date", bucket: str | None = None) -> DataFrame:
    """All distinct rows holding the greatest version of their key (conflicts kept).

    This is the state to keep between batches: a later batch must still see
    that a key's latest version is contested.  With ``bucket``, a column that
    follows from the key, the rows come back partitioned by it.
    """
    known = df.where(F.col(key).isNotNull())
    candidates = (known.repartition(bucket) if bucket else repartition_by(known, key)).dropDuplicates()
    w = Window.partitionBy(*([bucket] if bucket else []), key)
    return candidates.withColumn("_top", F.max(version).over(w)).where(
        F.col(version) == F.col("_top")
    ).drop("_top")


def resolve_candidates(candidates: DataFrame, key: str = "id") -> DataFrame:
    """Keys with exactly one candidate row, from ``latest_candidates`` output."""
    w = Window.partitionBy(key)
    return candidates.withColumn("_n", F.count(F.lit(1)).over(w)).where(F.col("_n") == 1).drop("_n")
