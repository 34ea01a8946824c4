"""Lenient, time-zone-free parsers built only from native Spark expressions.

Spark 4 runs in ANSI mode, where ``cast`` raises on junk; every parser here
returns null instead, so a bad value nulls a field without failing the job.
None of them leaves the JVM, so whole-stage code generation stays intact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact timestamp text: four-digit year, then two digits for every other field.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
# A plain decimal number: optional sign, digits with an optional fraction, or a point then digits.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: str | Column) -> Column:
    """Remove leading and trailing white space of any kind (not only blanks)."""
    return F.regexp_replace(col_of(c), r"^\s+|\s+$", "")


def is_timestamp_text(c: str | Column) -> Column:
    """True when the text has the exact ``yyyy-MM-dd HH:mm:ss`` shape."""
    return col_of(c).rlike(TIMESTAMP_PATTERN)


def parse_timestamp(c: str | Column) -> Column:
    """Strict ``yyyy-MM-dd HH:mm:ss`` text to ``timestamp_ntz``; null when not a real time.

    The fields are assembled with ``try_make_timestamp_ntz``, so there is no
    time-zone conversion and no daylight-saving shift, and Feb 30 gives null.
    """
    c = col_of(c)
    shaped = is_timestamp_text(c)

    def part(start: int, length: int) -> Column:
        return F.substring(c, start, length).cast("int")

    ts = F.try_make_timestamp_ntz(
        part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2),
        F.substring(c, 18, 2).cast("decimal(8,6)"),
    )
    return F.when(shaped, ts)


def day_key(ts: str | Column) -> Column:
    """``yyyyMMdd`` text of a timestamp_ntz (years below 1000 are zero-padded).

    Built from the calendar fields, so no session time zone is involved.
    """
    ts = col_of(ts)
    return F.concat(
        F.lpad(F.year(ts).cast("string"), 4, "0"),
        F.lpad(F.month(ts).cast("string"), 2, "0"),
        F.lpad(F.dayofmonth(ts).cast("string"), 2, "0"),
    )


def lenient_int(c: str | Column) -> Column:
    """Count text to int: trimmed number text truncated toward zero, else null.

    Anything that is not a plain decimal number, or whose truncated value falls
    outside the 32-bit range, gives null.
    """
    t = strip_space(c)
    as_double = F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
    return as_double.try_cast("int")


def lenient_decimal(c: str | Column, precision: int, scale: int) -> Column:
    """Number text to ``decimal(p, s)``, rounded half away from zero; null if not a number.

    A number too large for the type also gives null; ``decimal_overflow`` tells
    the two cases apart.
    """
    t = strip_space(c)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast(f"decimal({precision},{scale})"))


def decimal_overflow(c: str | Column, precision: int, scale: int) -> Column:
    """True when number text does not fit ``decimal(p, s)`` after rounding."""
    t = strip_space(c)
    over = t.rlike(NUMBER_PATTERN) & t.try_cast(f"decimal({precision},{scale})").isNull()
    return F.coalesce(over, F.lit(False))


def split_list(c: str | Column, sep: str = ",") -> Column:
    """Split a separated list into trimmed, non-empty items (null list gives an empty array)."""
    items = F.transform(F.split(F.coalesce(col_of(c), F.lit("")), sep), strip_space)
    return F.filter(items, lambda x: x != "")
