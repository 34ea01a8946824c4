"""License notices in texts, found by ordered signature rules.

A text is read as lower-case words.  A scan for the rules' keywords decides
which patterns are tried on it at all.  Every match is an interval of words.  Rules
stand from the most to the least specific, and a match that overlaps one of an
earlier rule is dropped, so "Apache License 2.0" is not reported beside the notice around it.
Three base phrases are always reported, whatever overlaps them.

Null and empty texts have no words, no labels and score 0.  Repeated rows get
a row each.
"""

from __future__ import annotations

import functools
import re
from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starmart.llm.license_rules import RULES
from starmart.llm.texts import ALPHANUMERIC, LOWER, data, slices, words

# Phrases that always count, with their labels.
BASE = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

_WORDS_ONLY = bytes(int(LOWER[c]) if ALPHANUMERIC[c] else 32 for c in range(256))


class Detection(NamedTuple):
    """A license label on the words from ``start`` up to ``stop``."""

    start: int
    stop: int
    rule: int
    label: str


def _whole_words(pattern: str) -> re.Pattern:
    """The pattern between words; only a space separates them, other white space is part of a word."""
    return re.compile(rf"(?<![^ ]){pattern}(?![^ ])")


def _intervals(pattern: re.Pattern, text: str) -> Iterator[tuple[int, int]]:
    """First word and the word after the last of every match."""
    at = word = 0
    for match in pattern.finditer(text):
        word += text.count(" ", at, match.start())
        at = match.start()
        yield word, word + match[0].count(" ") + 1


@functools.cache
def _rules() -> tuple[list[tuple[str, re.Pattern]], ahocorasick.Automaton]:
    """The rules in order, and an automaton that gives the numbers of the rules behind each keyword."""
    rules, keywords = [], {phrase: [] for phrase in BASE}
    for number, line in enumerate(RULES.strip().splitlines()):
        label, gates, pattern = (part.strip() for part in line.split(" | ", 2))
        rules.append((label, _whole_words(rf"(?:{pattern})")))
        for keyword in gates.split(", "):
            keywords.setdefault(keyword, []).append(number)
    automaton = ahocorasick.Automaton()
    for keyword, numbers in keywords.items():
        automaton.add_word(keyword, numbers)
    automaton.make_automaton()
    return rules, automaton


def joined_words(text: bytes) -> str:
    """The text's lower-case words with single spaces between them."""
    return b" ".join(text.translate(_WORDS_ONLY).split()).decode("utf-8", "replace")


def base_phrases(text: str) -> list[Detection]:
    """All places of the base phrases in joined words, overlapping ones as well."""
    return [Detection(start, start + phrase.count(" ") + 1, -1, label) for phrase, label in BASE.items()
            for start, _ in _intervals(re.compile(rf"(?<![^ ])(?={phrase}(?![^ ]))"), text)]


def signatures(text: str) -> list[Detection]:
    """Matches of the rules in joined words that overlap no match of an earlier rule, by place."""
    rules, automaton = _rules()
    kept: list[Detection] = []
    for number in sorted({number for _, numbers in automaton.iter(text) for number in numbers}):
        label, pattern = rules[number]
        free = []
        for start, stop in _intervals(pattern, text):
            after = bisect_right(kept, start, key=lambda d: d.start)
            if (not after or kept[after - 1].stop <= start) and (after == len(kept) or kept[after].start >= stop):
                free.append(Detection(start, stop, number, label))
        kept = sorted(kept + free) if free else kept
    return kept


def scan(docs: DataFrame) -> DataFrame:
    """Words, base phrases, labels and score of every row of ``docs(doc_id, text)``.

    ``score`` grows with the length of the longest match, towards 1 for a whole notice.
    """

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, automaton = _rules()
        for batch, column in slices(batches):
            starts, _ = words(*data(column), ALPHANUMERIC)
            counts = np.bincount(np.searchsorted(data(column)[1], starts, "right") - 1, minlength=len(column))
            rows = []
            for text in column:
                text = joined_words(text.as_py())
                if next(automaton.iter(text), None) is None:
                    rows.append((0, None, None, "", "", 0.0))
                    continue
                base, more = base_phrases(text), signatures(text)
                places = [d.start for d in base]
                longest = max((d.stop - d.start for d in (*base, *more)), default=0)
                rows.append((len(base), min(places, default=None), max(places, default=None),
                             ",".join(sorted({d.label for d in base})),
                             ",".join(sorted({d.label for d in (*base, *more)})), longest / (longest + 1)))
            fields = zip(*rows)
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.float64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts), *map(pa.array, fields, kinds)],
                ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])

    return docs.select("doc_id", "text").mapInArrow(
        of, "doc_id long, n_words long, n_base long, first_word long, last_word long, "
            "base_labels string, labels string, score double")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License notices of every document."""
    return scan(spark.read.parquet(f"{root}/documents.parquet"))
