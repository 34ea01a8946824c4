"""Dense, deterministic surrogate keys without funnelling rows into one task.

A global ``row_number()`` would move every row to a single partition.  Instead
the rows are range-partitioned on the ordering, sorted within each range and
materialised once (the range bounds are sampled, so a recomputation could
draw different ones).  Each row then knows its partition and its position in
it; a table of per-partition counts, one row per partition, turns those into
global offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import materialize, range_partitions

_POS_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def add_surrogate_key(
    df: DataFrame,
    order_by: Sequence[str],
    start: int = 1,
    id_col: str = "id",
    partitions: int | None = None,
    bounded: bool = False,
) -> DataFrame:
    """Number rows ``start, start+1, ...`` without gaps in ascending ``order_by`` order.

    Nulls sort first and strings compare by code point.  Rows that tie on
    every ordering column take consecutive ids in an unspecified order, so
    ordering by all columns makes the result independent of input partitioning.
    The key column is put first.

    ``bounded=True`` is for inputs with a proven small size, such as a daily
    series (one row per calendar day): they are numbered by a single ranking
    window, which skips the materialisation.
    """
    order = [F.col(c).asc_nulls_first() for c in order_by]
    cols = [c for c in df.columns if c != id_col]
    if bounded:
        rank = F.row_number().over(Window.orderBy(*order)) + F.lit(start - 1)
        return df.select(rank.cast("int").alias(id_col), *cols)
    n = partitions or range_partitions(df)
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_row_tag", F.monotonically_increasing_id())
    )
    ranged = materialize(ranged)
    ranged = ranged.withColumn("_part", F.shiftright("_row_tag", _POS_BITS)).withColumn(
        "_pos", F.col("_row_tag").bitwiseAND(F.lit((1 << _POS_BITS) - 1))
    )
    # One row per partition: bounded by the partition count, never by the data.
    # They are stored, or each use of the keyed rows would count them all again.
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    ).fillna(0, subset=["_offset"])
    keyed = ranged.join(F.broadcast(materialize(offsets)), "_part").withColumn(
        id_col, (F.lit(start) + F.col("_offset") + F.col("_pos")).cast("int")
    )
    return keyed.select(id_col, *cols)


def max_key(df: DataFrame, id_col: str = "id") -> int:
    """The largest key present, or 0 for an empty table (for continuing on append)."""
    row = df.agg(F.max(id_col)).first()
    return int(row[0]) if row and row[0] is not None else 0
