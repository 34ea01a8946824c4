"""Projection, renaming and physical layout operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame


def project(df: DataFrame, keep: Iterable[str] | None = None, drop: Iterable[str] = ()) -> DataFrame:
    """Keep the named columns (in that order), then remove the dropped ones."""
    if keep is not None:
        df = df.select(*keep)
    drop = list(drop)
    return df.drop(*drop) if drop else df


def flatten_struct(df: DataFrame, struct: str, keys: Iterable[str]) -> DataFrame:
    """Lift a struct's fields to top-level columns, followed by the parent keys.

    One row out per row in; a null struct gives null fields.
    """
    return df.select(f"{struct}.*", *keys)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns in place, keeping their positions."""
    return df.withColumnsRenamed(dict(mapping))


def sort_partitions(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Sort rows ascending inside each partition; there is no global order."""
    return df.sortWithinPartitions(*keys)


def spread_partitions(df: DataFrame, n: int, *keys: str) -> DataFrame:
    """Shuffle into ``n`` partitions, round-robin or hashed on ``keys``."""
    return df.repartition(n, *keys) if keys else df.repartition(n)
