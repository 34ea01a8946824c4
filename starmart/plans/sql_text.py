"""SQL expression snippets for the reference queries written in DuckDB's dialect.

The plans carry a reference SQL statement for each query that SQL can state
exactly, over views named like the feeds (business, users, checkin, tip,
review, temperature, precipitation).  Tests run that SQL in DuckDB and
compare it with the Spark result.  These helpers spell the shared parsing
rules once, so each statement reads like its query's definition.
"""

from __future__ import annotations

_TS_SHAPE = r"'^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$'"
_NUMBER = r"'^[+-]?(\d+\.?\d*|\.\d+)$'"


def trimmed(col: str) -> str:
    return rf"regexp_replace({col}, '^\s+|\s+$', '', 'g')"


def ts(col: str) -> str:
    """Strict yyyy-MM-dd HH:mm:ss text to TIMESTAMP, else null."""
    return (f"CASE WHEN regexp_matches({col}, {_TS_SHAPE}) "
            f"THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') END")


def lenient_int(col: str) -> str:
    """Trimmed number text truncated toward zero to INTEGER, else null."""
    t = trimmed(col)
    return (f"CASE WHEN regexp_matches({t}, {_NUMBER}) "
            f"THEN TRY_CAST(trunc(TRY_CAST({t} AS DOUBLE)) AS INTEGER) END")


def lenient_dec(col: str, p: int, s: int) -> str:
    """Trimmed number text to DECIMAL(p, s), else null."""
    t = trimmed(col)
    return f"CASE WHEN regexp_matches({t}, {_NUMBER}) THEN TRY_CAST({t} AS DECIMAL({p},{s})) END"


def number_overflows(col: str, p: int, s: int) -> str:
    t = trimmed(col)
    return (f"coalesce(regexp_matches({t}, {_NUMBER}) AND TRY_CAST({t} AS DECIMAL({p},{s})) IS NULL, false)")


def dbl_dec(col: str, p: int, s: int) -> str:
    """DOUBLE to DECIMAL(p, s) through its shortest decimal text, rounding half away from zero."""
    return f"TRY_CAST(CAST({col} AS VARCHAR) AS DECIMAL({p},{s}))"


def dbl_dec_bad(col: str, p: int, s: int) -> str:
    return f"coalesce({col} IS NOT NULL AND {dbl_dec(col, p, s)} IS NULL, false)"


def int_bad(col: str, typ: str) -> str:
    return f"coalesce({col} IS NOT NULL AND TRY_CAST({col} AS {typ}) IS NULL, false)"


def too_long(col: str, n: int = 1024) -> str:
    return f"coalesce(length({col}) > {n}, false)"


def ordered_key(cols: list[str]) -> str:
    """Dense 1..n key in ascending order of ``cols``, nulls first."""
    order = ", ".join(f'"{c}" ASC NULLS FIRST' for c in cols)
    return f"CAST(row_number() OVER (ORDER BY {order}) AS INTEGER)"


def quoted(cols: list[str]) -> str:
    return ", ".join(f'"{c}"' for c in cols)


def split_items(col: str, sep: str = ",") -> str:
    """List of trimmed, non-empty items of a separated text (empty list for null)."""
    return (f"list_filter(list_transform(string_split(coalesce({col}, ''), '{sep}'), "
            f"lambda x: trim(x)), lambda x: x <> '')")
