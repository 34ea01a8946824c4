"""Joins and runs over daily series, such as one reading per place and day.

Each works on (group, day) pairs, which the calendar bounds: rows of a large
table are reduced to their pairs, and take the result by an equal join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import broadcast_if_small


def join_last_known(rows: DataFrame, readings: DataFrame, group: str, day: str, since: str) -> DataFrame:
    """``rows`` with the reading of their group on the latest day not after their own.

    ``readings`` has at most one row for each ``group`` and ``day`` (a date).  Its other columns are added, and
    ``since``, the day of the reading.  Rows without an earlier reading, a group or a day get nulls.
    """
    values = [c for c in readings.columns if c not in (group, day)]
    known = readings.select(group, day, F.struct(F.col(day).alias(since), *values).alias("_reading"))
    asked = rows.select(group, day).distinct().withColumn("_reading", F.lit(None).cast(known.schema["_reading"].dataType))
    # A reading comes before the rows of its own day.
    order = Window.partitionBy(group).orderBy(day, F.col("_reading").isNull())
    found = (known.unionByName(asked).where(F.col(group).isNotNull() & F.col(day).isNotNull())
             .withColumn("_last", F.last("_reading", ignorenulls=True).over(order))
             .where(F.col("_reading").isNull()).select(group, day, "_last"))
    return rows.join(broadcast_if_small(found), [group, day], "left").select(
        *rows.columns, *(F.col(f"_last.{c}").alias(c) for c in (since, *values)))


def spells(days: DataFrame, groups: Sequence[str], day: str, at_least: int = 1) -> DataFrame:
    """``groups``, ``first_day``, ``last_day`` and ``days`` of every longest run of consecutive days.

    Repeated days count once.
    """
    place = F.row_number().over(Window.partitionBy(*groups).orderBy(day))
    # Within a run, the day and its place in the group rise together.
    runs = days.select(*groups, day).distinct().withColumn("_start", F.date_sub(day, place))
    return runs.groupBy(*groups, "_start").agg(
        F.min(day).alias("first_day"), F.max(day).alias("last_day"), F.count(F.lit(1)).cast("int").alias("days")
    ).where(F.col("days") >= at_least).drop("_start")
