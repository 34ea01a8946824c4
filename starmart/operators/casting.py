"""Typing operators: the lenient parsers applied to named columns of a table, in place."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import day_key, lenient_int, parse_timestamp, strip_space


def parse_timestamps(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text to timestamp_ntz in place; junk gives null."""
    return df.withColumns({c: parse_timestamp(c) for c in cols})


def cast_integers(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Cast count text to int in place: truncated toward zero; junk and overflow give null."""
    return df.withColumns({c: lenient_int(c) for c in cols})


def cast_doubles(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Cast number text to double in place; text that is not a number gives null and the row stays."""
    return df.withColumns({c: strip_space(c).try_cast("double") for c in cols})


def add_day_key(df: DataFrame, col: str, out: str) -> DataFrame:
    """Add ``out``, the ``yyyyMMdd`` day of timestamp text in ``col`` (null when not a real time)."""
    return df.withColumn(out, day_key(parse_timestamp(col)))


def add_length(df: DataFrame, col: str, out: str) -> DataFrame:
    """Add ``out``, the number of characters of ``col`` (null stays null)."""
    return df.withColumn(out, F.length(F.col(col)))
