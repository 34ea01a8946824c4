"""Table contracts a relational store would enforce on insert, run as set operations.

Running them in Spark before a write makes them hold for any sink (Parquet
files as well as a database), and reports every offending row at once
instead of failing on the first.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.operators.rules import FAILED_RULE
from starmart.schemas import TableSpec
from starmart.session import broadcast_if_small, materialize


# Column that says how many equal input rows a row stands for.
COPIES = "_copies"


def _typed(df: DataFrame, spec: TableSpec):
    """(name, typed column, violation flag) for each spec column present in ``df``."""
    out = []
    for f in spec.schema.fields:
        if f.name not in df.columns:
            continue
        src = F.col(f.name)
        src_type = df.schema[f.name].dataType
        same_type = src_type == f.dataType
        tgt = src if same_type else src.try_cast(f.dataType)
        bad = None if same_type else (src.isNotNull() & tgt.isNull())
        if f.name in spec.varchar and isinstance(f.dataType, T.StringType):
            too_long = F.length(tgt) > spec.max_chars
            bad = too_long if bad is None else (bad | too_long)
        out.append((f.name, tgt, bad))
    return out


def conform(df: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """Convert ``df`` to the spec's types; split off rows with a value that does not fit.

    A value violates when it is non-null and the exact cast gives null (out of
    range, too many digits after rounding half away from zero), or when a
    varchar value is longer than the limit in characters.  Nulls never
    violate.  ``rejected`` keeps the input values plus ``failed_rule``.
    """
    checks = _typed(df, spec)
    flags = [F.when(bad, F.lit(f"{name} does not fit")) for name, _, bad in checks if bad is not None]
    reason = F.coalesce(*flags) if flags else F.lit(None).cast("string")
    tagged = df.withColumn(FAILED_RULE, reason)
    kept = tagged.where(F.col(FAILED_RULE).isNull()).select(
        *[tgt.alias(name) for name, tgt, _ in _typed(df, spec)]
    )
    rejected = tagged.where(F.col(FAILED_RULE).isNotNull())
    return kept, rejected


def type_violations(
    df: DataFrame, spec: TableSpec, row_id: str | Column, table_name: str | None = None,
    names: dict[str, str] | None = None,
) -> DataFrame:
    """One row per (input row, column) whose non-null value does not fit the spec.

    Columns: table_name, row_id, column_name, bad_value (the value as text).
    ``names`` maps a spec column to the name reported for it.
    """
    names = names or {}
    row_id_col = F.col(row_id) if isinstance(row_id, str) else row_id
    items = [
        F.when(bad, F.struct(F.lit(names.get(name, name)).alias("column_name"),
                             F.col(name).cast("string").alias("bad_value")))
        for name, _, bad in _typed(df, spec)
        if bad is not None
    ]
    found = F.filter(F.array(*items), lambda x: x.isNotNull())
    return (
        df.select(row_id_col.alias("row_id"), F.explode(found).alias("v"))
        .select(F.lit(table_name or spec.name).alias("table_name"), "row_id",
                "v.column_name", "v.bad_value")
    )


def primary_key_violations(
    df: DataFrame, key: str, existing: DataFrame | None = None, existing_key: str | None = None,
) -> DataFrame:
    """Keys that are null, repeated, or already present in ``existing``.

    Columns: key_value, rows (rows carrying the key), distinct_rows (distinct
    whole rows among them; 1 means exact copies only), already_stored.
    All null keys form one group with a null key_value.
    """
    stats = df.groupBy(F.col(key).alias("key_value")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(*[F.col(c) for c in df.columns])).alias("distinct_rows"),
    )
    if existing is None:
        return stats.where(F.col("key_value").isNull() | (F.col("rows") > 1)).withColumn(
            "already_stored", F.lit(False)
        )
    ek = existing.select(F.col(existing_key or key).alias("key_value")).distinct() \
        .withColumn("already_stored", F.lit(True))
    joined = stats.join(ek, "key_value", "left").fillna(False, subset=["already_stored"])
    return joined.where(
        F.col("key_value").isNull() | (F.col("rows") > 1) | F.col("already_stored")
    )


def foreign_key_violations(child: DataFrame, col: str, parent: DataFrame, key: str) -> DataFrame:
    """Non-null references of ``child.col`` with no ``parent.key``; nulls are allowed.

    Columns: missing_id, child_rows.  The child is counted per value before the
    anti join, so a value carried by a third of all rows is one row by then.
    """
    refs = (
        child.where(F.col(col).isNotNull())
        .groupBy(F.col(col).alias("missing_id"))
        .agg(F.count(F.lit(1)).alias("child_rows"))
    )
    parents = parent.select(F.col(key).alias("missing_id")).where(F.col("missing_id").isNotNull())
    return refs.join(parents.distinct(), "missing_id", "left_anti")


def drop_dangling(child: DataFrame, col: str | Sequence[str], parent: DataFrame | Sequence[DataFrame],
                  key: str) -> tuple[DataFrame, DataFrame]:
    """Split ``child`` into rows whose references exist (or are null) and dangling rows.

    With several columns, each has the parent at its place, and a rejected row
    names the first column without one.  The dangling values of all columns are
    found together, in one pass over the child's distinct references (collapsed
    per task before the shuffle, so a value carried by a third of all rows is
    one row by then) and an anti join to the parents.  The child is then matched
    against those usually tiny sets, broadcast after a size check, so the large
    child side is never shuffled on a skewed key.
    """
    cols, parents = ([col], [parent]) if isinstance(col, str) else (col, parent)

    def numbered(i: int, value: str) -> Column:
        return F.struct(F.lit(i).alias("_at"), F.col(value).alias("_ref"))

    refs = child.select(F.inline(F.array(*[numbered(i, c) for i, c in enumerate(cols)])))
    known = reduce(DataFrame.unionByName, (p.select(numbered(i, key).alias("r")).select("r.*") for i, p in enumerate(parents)))
    missing = materialize(refs.where("_ref is not null").distinct().join(
        known.where("_ref is not null").distinct(), ["_at", "_ref"], "left_anti"))
    kept, found, reasons = child, child, []
    for i, c in enumerate(cols):
        value = f"_missing_{i}"
        values = broadcast_if_small(missing.where(F.col("_at") == i).select(F.col("_ref").alias(value)))
        kept = kept.join(values, F.col(c) == F.col(value), "left_anti")
        found = found.join(values, F.col(c) == F.col(value), "left")
        reasons.append(F.when(F.col(value).isNotNull(), F.lit(f"{c} has no parent")))
    rejected = found.select(*child.columns, F.coalesce(*reasons).alias(FAILED_RULE)).where(F.col(FAILED_RULE).isNotNull())
    return kept, rejected


def collapse_and_check_key(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Collapse exact copies, then reject rows whose key is null or still shared.

    Returns (kept, rejected); ``COPIES`` says how many equal rows each row
    stands for.  Only hashes of the keys are shuffled to find those that occur
    more than once.  Their rows, and those without a key, are grouped and stored
    once, while all others, usually nearly the whole table, stay where they are.
    """
    has_key, hashed = F.col(key).isNotNull(), F.xxhash64(key)
    # Different keys with one hash are only grouped in vain.
    shared = broadcast_if_small(materialize(
        df.where(has_key).groupBy(hashed.alias("_hash")).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1").select("_hash")))
    single = df.where(has_key).join(shared, hashed == F.col("_hash"), "left_anti").withColumn(COPIES, F.lit(1).cast("long"))
    # Rows without a key are dealt by all their values, so they never gather in one task.
    dealt = F.when(has_key, hashed).otherwise(F.xxhash64(*df.columns))
    unclear = df.join(shared, dealt == F.col("_hash"), "left").where(~has_key | F.col("_hash").isNotNull())
    counted = materialize(unclear.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(COPIES)).withColumn(
        "_k", F.count(F.lit(1)).over(Window.partitionBy(dealt, key))))
    kept = single.unionByName(counted.where(has_key & (F.col("_k") == 1)).drop("_k"))
    rejected = counted.where(~has_key | (F.col("_k") > 1)).drop("_k").withColumn(
        FAILED_RULE, F.when(has_key, F.lit(f"{key} repeated")).otherwise(F.lit(f"{key} null")))
    return kept, rejected
