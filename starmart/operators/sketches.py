"""Bounded-memory frequent items (Misra-Gries) over a column of any size.

Misra-Gries keeps at most ``k`` counters per task.  Per-partition summaries
are computed with pandas inside ``mapInPandas`` (one Arrow batch at a time),
then merged by a distributed sum and one subtraction of the (k+1)-th largest
merged counter (Agarwal et al., "Mergeable Summaries", 2012).  Every estimate
is then at most N/(k+1) below the true count and never above it.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import materialize


def _misra_gries_partition(col: str, k: int):
    def run(batches):
        counters = pd.Series(dtype="int64")
        seen = 0
        for pdf in batches:
            values = pdf[col].dropna()
            seen += len(values)
            counters = counters.add(values.value_counts(), fill_value=0)
            if len(counters) > k:
                cut = counters.nlargest(k + 1).iloc[-1]
                counters = counters - cut
                counters = counters[counters > 0]
        out = pd.DataFrame({"item": counters.index.astype(str), "count": counters.values.astype("int64")})
        total = pd.DataFrame({"item": [None], "count": [seen]})
        yield pd.concat([out, total], ignore_index=True)

    return run


def frequent_items(df: DataFrame, col: str, k: int = 2000) -> tuple[DataFrame, int]:
    """(item, estimate) lower-bound counts of the items that may be frequent, and N.

    N counts the non-null values.  Each estimate is within N/(k+1) below the
    true count; any item with more than N/(k+1) occurrences is present.
    """
    summaries = df.select(F.col(col).cast("string").alias(col)).mapInPandas(
        _misra_gries_partition(col, k), "item string, count long"
    )
    merged = materialize(summaries.groupBy("item").agg(F.sum("count").alias("count")))
    total = merged.where(F.col("item").isNull()).first()
    n = int(total["count"]) if total else 0
    items = merged.where(F.col("item").isNotNull())
    top = items.orderBy(F.col("count").desc()).limit(k + 1).collect()
    cut = int(top[k]["count"]) if len(top) > k else 0
    estimates = items.select("item", (F.col("count") - F.lit(cut)).alias("estimate")).where(
        F.col("estimate") > 0)
    return estimates, n
