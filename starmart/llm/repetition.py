"""Periodic runs: stretches of a text in which the same few words come again and again.

A run repeats its period at least three times and is as long as it can be.
Words are appended to a suffix automaton, whose suffix links form a tree.
Appending a word recolours the path from its state to the root with the place
of the word, as the access operation of a link-cut tree does.  Each old colour
on the way says where the suffixes of that stretch of lengths ended before; if
that is no further back than the suffix is long, the text repeats itself there,
and the match is extended to the whole run.  The tree is known before the first
access, so its preferred paths are kept as stacks along heavy paths.

Only stretches whose windows of words occur more than once in the text can hold a
run, so only they get an automaton, of about one kilobyte for each of their words.

Words are what ASCII white space separates, compared byte by byte.  Null and
empty texts have no words and no runs.  Repeated rows get a row each.  An empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.texts import NON_SPACE, Hasher, data, mix, slices, words

MIN_WORDS = 24
MIN_REPEATS = 3
# A run without one period still has this many words, and each window of them occurs twice in the run.
WINDOW = MIN_WORDS - MIN_WORDS // MIN_REPEATS

_RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])


# ---------------------------------------------------------------- runs of one text


def _automaton(sequence: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Longest lengths and suffix links of all states, and the state of every prefix."""
    lengths, links, moves = [0], [-1], [{}]
    prefixes = []
    last = 0
    for word in sequence:
        state = len(lengths)
        lengths.append(lengths[last] + 1)
        links.append(0)
        moves.append({})
        at = last
        while at >= 0 and word not in moves[at]:
            moves[at][word] = state
            at = links[at]
        if at >= 0:
            target = moves[at][word]
            if lengths[target] > lengths[at] + 1:
                copy = len(lengths)
                lengths.append(lengths[at] + 1)
                links.append(links[target])
                moves.append(moves[target].copy())
                links[target] = copy
                while at >= 0 and moves[at].get(word) == target:
                    moves[at][word] = copy
                    at = links[at]
                target = copy
            links[state] = target
        prefixes.append(state)
        last = state
    return lengths, links, prefixes


def _heads(lengths: list[int], links: list[int]) -> list[int]:
    """The top state of the heavy path of every state."""
    downwards = np.argsort(lengths, kind="stable").tolist()
    sizes = [1] * len(lengths)
    heavy = [-1] * len(lengths)
    for state in reversed(downwards[1:]):
        above = links[state]
        sizes[above] += sizes[state]
        if heavy[above] < 0 or sizes[state] > sizes[heavy[above]]:
            heavy[above] = state
    heads = list(range(len(lengths)))
    for state in downwards[1:]:
        if heavy[links[state]] == state:
            heads[state] = heads[links[state]]
    return heads


def _repetitions(sequence: list[int]) -> Iterator[tuple[int, int]]:
    """Places and periods at which the words up to there have repeated often enough."""
    lengths, links, prefixes = _automaton(sequence)
    heads = _heads(lengths, links)
    paths: dict[int, list[tuple[int, int]]] = {}
    for place, state in enumerate(prefixes):
        while state > 0:
            longest, path = lengths[state], paths.setdefault(heads[state], [])
            while path:
                reach, before = path[-1]
                if min(reach, longest) >= (MIN_REPEATS - 1) * (place - before):
                    yield place, place - before
                if reach > longest:
                    break
                path.pop()
                if reach == longest:
                    break
            path.append((longest, place))
            state = links[heads[state]]


def _matching(same: np.ndarray, other: np.ndarray) -> int:
    """How many leading entries of two equally long arrays agree."""
    at, step = 0, 64
    while at < len(same):
        differ = same[at:at + step] != other[at:at + step]
        if differ.any():
            return at + int(differ.argmax())
        at, step = at + step, 2 * step
    return len(same)


def runs(sequence: np.ndarray) -> list[tuple[int, int, int]]:
    """``start``, ``length`` and ``period`` of every run in a sequence of numbers, by start, then period."""
    found = []
    ends: dict[int, int] = {}
    for place, period in _repetitions(sequence.tolist()):
        if place < ends.get(period, 0):
            continue
        end = place + 1 + _matching(sequence[place + 1:], sequence[place + 1 - period:len(sequence) - period])
        back = _matching(sequence[place - period::-1], sequence[place:period - 1:-1])
        start = place + 1 - period - back
        ends[period] = end
        if end - start >= max(MIN_WORDS, MIN_REPEATS * period):
            found.append((start, end - start, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


# ---------------------------------------------------------------- all texts


def _repeated_stretches(hashes: np.ndarray, doc: np.ndarray) -> Iterator[tuple[int, int]]:
    """Stretches of words, each within one text, all of whose windows occur again in that text."""
    window, width = mix(hashes + mix(doc.astype(np.uint64))), 1
    while width < WINDOW:
        step = min(width, WINDOW - width)
        window = mix(mix(window[:len(window) - step]) + np.uint64(3) * window[step:])
        width += step
    if len(hashes) < WINDOW:
        return
    here = np.flatnonzero(doc[WINDOW - 1:] == doc[:len(doc) - WINDOW + 1])
    order = here[np.argsort(window[here])]
    equal = window[order][1:] == window[order][:-1]
    first = np.union1d(order[1:][equal], order[:-1][equal])
    if not len(first):
        return
    # Windows that overlap or touch join, unless a text ends between them.
    apart = (np.diff(first) > WINDOW) | (doc[first[1:]] != doc[first[:-1]])
    for part in np.split(first, np.flatnonzero(apart) + 1):
        yield int(part[0]), int(part[-1]) + WINDOW


def collapsed(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``runs`` and ``collapsed``, which replace columns of these names.

    ``runs`` lists every run's first word, length and period, in words.
    ``collapsed`` is the text without what follows the first period of a run, its words
    joined by single spaces.
    """
    kept = [f for f in docs.schema.fields if f.name not in ("runs", "collapsed")]
    schema = T.StructType([*kept, T.StructField("runs", T.ArrayType(_RUN)), T.StructField("collapsed", T.StringType())])

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, column in slices(batches, text):
            raw, ends = data(column)
            starts, stops = words(raw, ends, NON_SPACE)
            doc = np.searchsorted(ends, starts, "right") - 1
            hashes = Hasher(raw)(starts, stops)
            first = np.searchsorted(starts, ends)
            found: list[list[tuple[int, int, int]]] = [[] for _ in range(len(column))]
            for a, b in _repeated_stretches(hashes, doc):
                numbers = np.unique(hashes[a:b], return_inverse=True)[1]
                found[doc[a]] += [(a - int(first[doc[a]]) + start, length, period)
                                  for start, length, period in runs(numbers)]
            texts = []
            for value, of_text in zip(column, found):
                parts = value.as_py().split()
                if of_text:
                    keep = np.ones(len(parts), dtype=bool)
                    for start, length, period in of_text:
                        keep[start + period:start + length] = False
                    parts = [parts[i] for i in np.flatnonzero(keep)]
                texts.append(b" ".join(parts))
            listed = [[dict(zip(_RUN.names, run)) for run in of_text] for of_text in found]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(listed, pa.list_(pa.struct([(n, pa.int64()) for n in _RUN.names]))),
                 pa.array(texts, pa.binary()).cast(pa.string())], [*batch.schema.names, "runs", "collapsed"])

    return docs.select(*(F.col(f"`{f.name}`") for f in kept)).mapInArrow(of, schema)


def run_digests(docs: DataFrame) -> DataFrame:
    """Of every row of ``docs(doc_id, text)``: its most repetitive run, and digests of all runs and of what is left."""
    def more(best: Column, run: Column) -> Column:
        return F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best)

    listed = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    lines = F.concat(F.array_join(listed, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    best = F.aggregate("runs", F.get("runs", F.lit(0)), more)
    return collapsed(docs.select("doc_id", "text")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")).select(
        "doc_id", "n_runs", "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
