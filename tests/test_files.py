"""Lossless staged CSV and JSON lines with malformed records."""

from __future__ import annotations

import os
import tempfile

# Made-up texts for the test: awkward characters a review may hold.
TEXTS = [
    "line one\nline two", "crlf\r\nend", 'quote "inside", comma', "trailing backslash\\",
    "  padded  ", "emoji \U0001F600 ok", "", None, "\\N-like but longer",
]


def test_typing_operators(spark):
    from starmart.operators.casting import add_day_key, add_length, cast_doubles, cast_integers, parse_timestamps

    df = spark.createDataFrame([("2020-02-29 23:59:59", "3.7", "4.5", "abc"),
                                ("2020-02-30 00:00:00", "x", "five", None)], "d string, n string, s string, t string")
    out = add_length(add_day_key(cast_doubles(cast_integers(df, ["n"]), ["s"]), "d", "day"), "t", "len")
    out = parse_timestamps(out, ["d"])
    rows = [tuple(r) for r in out.select("n", "s", "day", "len").collect()]
    assert rows == [(3, 4.5, "20200229", 3), (None, None, None, None)]


def test_command_line_staging(spark):
    from conftest import data_dir
    from starmart.__main__ import main

    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "staging")
    assert main(["staging", "--feeds", data_dir("sf0.001"), "--staging", out]) == 0
    assert sorted(os.listdir(out)) == ["attributes", "business", "checkin", "hours", "review", "tip", "user"]
