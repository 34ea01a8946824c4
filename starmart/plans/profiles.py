"""A profile of every column of the raw feeds: missing, blank and different values, and lengths."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.sources.feeds import read_feeds

HLL_LG_K = 14  # 16,384 registers: about 0.8% relative standard error, exact for a few dozen values


def leaf_columns(schema: T.StructType, parent: str = "") -> dict[str, T.DataType]:
    """Name and type of every column; a structure's fields stand for it, named like ``hours.Monday``."""
    found: dict[str, T.DataType] = {}
    for field in schema.fields:
        name = f"{parent}{field.name}"
        inner = field.dataType
        found |= leaf_columns(inner, f"{name}.") if isinstance(inner, T.StructType) else {name: inner}
    return found


def profile(table: DataFrame, name: str) -> DataFrame:
    """A row for each column of ``table``, from one pass with a sketch per column."""

    def figures(column: str, kind: T.DataType) -> Column:
        value = F.col(".".join(f"`{part}`" for part in column.split(".")))
        is_text = isinstance(kind, T.StringType)
        # Sketches pass over empty texts, so they get hashes.
        hashed = F.when(value.isNotNull(), F.xxhash64(value))
        distinct = F.hll_sketch_estimate(F.hll_sketch_agg(hashed, HLL_LG_K))
        return F.struct(
            F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), F.count(F.lit(1)).alias("rows"),
            F.count_if(value.isNull()).alias("nulls"),
            (F.count_if(value.rlike(r"^[ \t\r\n]*+\z")) if is_text else F.lit(None).cast("bigint")).alias("blanks"),
            (F.max(F.length(value)) if is_text else F.lit(None).cast("int")).alias("longest"),
            F.coalesce(distinct, F.lit(0)).cast("bigint").alias("distinct_values"))

    rows = table.agg(F.array(*(figures(c, t) for c, t in leaf_columns(table.schema).items())).alias("columns"))
    return rows.select(F.inline("columns"))


def profile_feeds(feeds: dict[str, DataFrame]) -> DataFrame:
    """``profile`` of every feed."""
    return reduce(DataFrame.unionByName, (profile(table, name) for name, table in feeds.items()))


def profile_feeds_query(spark: SparkSession, root: str) -> DataFrame:
    return profile_feeds(read_feeds(spark, root))
