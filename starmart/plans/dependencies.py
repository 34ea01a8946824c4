"""Which columns determine others, and with how many exceptions.

The search goes up the lattice of column sets.  A set is tried for a column only
while none of its subsets determines it, so near-unique columns end most
branches at once.  All sets of one size are counted together: a row gives one
short record for each set and column under trial.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans.activity import distinct_businesses
from starmart.session import materialize
from starmart.sources.feeds import read_feed

BUSINESS_COLUMNS = ("address", "categories", "city", "is_open", "latitude", "longitude", "name", "postal_code",
                    "review_count", "stars", "state")
EXCEPTIONS_PERCENT = 1

# Sets and columns that are counted in one pass over the rows.
TRIALS = 256


def _exceptions(rows: DataFrame, trials: Sequence[tuple[tuple[str, ...], str]]) -> dict[int, int]:
    """For each (set, column), the rows to remove so that the set determines the column.

    ``rows`` holds a hash for every column, which tells null from all values.
    """
    each = F.explode(F.array(*(F.struct(F.lit(k).alias("trial"), F.xxhash64(F.lit(0), *group).alias("group"),
                                        F.col(column).alias("value")) for k, (group, column) in enumerate(trials))))
    counts = rows.select(each.alias("t")).groupBy("t.trial", "t.group", "t.value").count()
    groups = counts.groupBy("trial", "group").agg((F.sum("count") - F.max("count")).alias("exceptions"))
    return dict(map(tuple, groups.groupBy("trial").agg(F.sum("exceptions")).collect()))


def column_dependencies(df: DataFrame, columns: Sequence[str], percent: float = EXCEPTIONS_PERCENT) -> DataFrame:
    """``determinant``, ``dependent`` and ``exceptions`` of every smallest set that determines a column.

    A set determines a column if removing at most ``percent`` of the rows leaves equal values in it wherever
    the set is equal.  Nulls equal each other and nothing else.
    """
    columns = sorted(columns)
    rows = materialize(df.select(*(F.xxhash64(F.isnull(f"`{c}`"), f"`{c}`").alias(c) for c in columns)))
    allowed = rows.count() * percent / 100
    found: list[tuple[list[str], str, int]] = []
    for size in range(len(columns)):
        trials = [(group, column) for column in columns
                  for group in combinations([c for c in columns if c != column], size)
                  if not any(column == other and set(smaller) <= set(group) for smaller, other, _ in found)]
        for at in range(0, len(trials), TRIALS):
            part = trials[at:at + TRIALS]
            exceptions = _exceptions(rows, part)
            found += [(list(group), column, exceptions.get(k, 0)) for k, (group, column) in enumerate(part)
                      if exceptions.get(k, 0) <= allowed]
        if not trials:
            break
    return df.sparkSession.createDataFrame(found, "determinant array<string>, dependent string, exceptions long")


def column_dependencies_query(spark: SparkSession, root: str) -> DataFrame:
    return column_dependencies(distinct_businesses(read_feed(spark, root, "business")), BUSINESS_COLUMNS)
