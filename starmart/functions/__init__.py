"""Column-level helpers: lenient parsers and list splitting on native expressions."""

from starmart.functions.parsing import (
    NUMBER_PATTERN,
    TIMESTAMP_PATTERN,
    day_key,
    decimal_overflow,
    is_timestamp_text,
    lenient_decimal,
    lenient_int,
    parse_timestamp,
    split_list,
    strip_space,
)

__all__ = [
    "NUMBER_PATTERN",
    "TIMESTAMP_PATTERN",
    "day_key",
    "decimal_overflow",
    "is_timestamp_text",
    "lenient_decimal",
    "lenient_int",
    "parse_timestamp",
    "split_list",
    "strip_space",
]
