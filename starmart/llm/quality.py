"""Text quality from word counts and from how well a public vocabulary fits a text.

Byte-level vocabularies spend few tokens on prose of the languages they were
made for, and many on noise.  Three figures for each vocabulary measure the fit: characters per
token, the share of tokens that stand for a single byte, and the entropy of
the tokens.  Each figure depends on the length of a text, so a line over the
lengths says what to expect.  For each language (or script, where the language
is unknown) the quartiles of the distances from that line give a band, and
documents outside one are rejected.  Two base rules reject short and repetitive
texts first.

Null and empty texts have no words and fail the base rules.  Repeated rows get
a row each, and weigh as such in the bands.  The fewer documents a language has, the
more the band of its script counts beside its own, stretched to the language's
median, as languages of one script differ.  The fewer the script has, the wider
its band, since little tells what is usual.  An empty table gives an empty result.
"""

from __future__ import annotations

import base64
import functools
import math
import os
import re
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.texts import NON_SPACE, Hasher, data, mix, slices, words
from starmart.session import broadcast_if_small, materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# With so many documents, a language's own band counts as much as that of its script.
EVEN_GROUP = 50

SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[np.frombuffer(b"#*$%&|<>", np.uint8)] = True
CHARACTER_STARTS = (np.arange(256) & 0xC0) != 0x80

# Scripts by the first byte of their characters in UTF-8.
SCRIPTS = ("none", "latin", "greek", "cyrillic", "hebrew or arabic", "indic", "east asian")
_SCRIPT_OF = np.zeros(256, dtype=np.uint8)
for _first, _last, _script in ((65, 90, 1), (97, 122, 1), (0xC3, 0xC9, 1), (0xCE, 0xCF, 2), (0xD0, 0xD4, 3),
                               (0xD6, 0xDD, 4), (0xE0, 0xE0, 5), (0xE3, 0xED, 6)):
    _SCRIPT_OF[_first:_last + 1] = _script

# How byte-level vocabularies split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# The figures of vocabulary fit, and how many interquartile ranges their bands reach beyond the quartiles.
WIDTHS = {"chars_per_token": 3.0, "byte_share": 4.0, "token_entropy": 3.5}
VOCABULARIES = ("byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken")

# Longer white space is cut before it is tokenised: the split pattern looks ahead over all of it at each step.
_LONG_SPACE = re.compile(r"(\s{200,})")


def fit_columns(vocabularies: int) -> list[str]:
    """A column for each vocabulary and figure."""
    return [f"{m}_{k}" for k in range(1, vocabularies + 1) for m in WIDTHS]


@functools.lru_cache(maxsize=4)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})


def token_fit(text: str, encoding: tiktoken.Encoding) -> tuple[float, float, float] | tuple[None, None, None]:
    """Characters per token, share of single-byte tokens and token entropy in bits; nulls for an empty text."""
    counts: Counter = Counter()
    for k, part in enumerate(_LONG_SPACE.split(text)):
        for at in range(0, len(part), 200 if k % 2 else max(len(part), 1)):
            counts.update(encoding.encode_ordinary(part[at:at + 200] if k % 2 else part))
    total = sum(counts.values())
    if not total:
        return None, None, None
    single = sum(n for token, n in counts.items() if token < 256)
    entropy = math.log2(total) - sum(n * math.log2(n) for n in counts.values()) / total
    return len(text) / total, single / total, entropy


def _duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _repeated_words(hashes: np.ndarray, doc: np.ndarray, texts: int) -> np.ndarray:
    """For each text, the words that lie in a three-word window found twice or more in it."""
    here = np.flatnonzero(doc[2:] == doc[:-2])
    window = mix(mix(hashes[here]) + hashes[here + 1]) * np.uint64(3) + hashes[here + 2]
    window = mix(window + mix(doc[here].astype(np.uint64) + np.uint64(1)))
    order = np.argsort(window)
    equal = window[order][1:] == window[order][:-1]
    repeated = np.zeros(len(hashes), dtype=bool)
    for found in (here[order[1:][equal]], here[order[:-1][equal]]):
        for k in range(3):
            repeated[found + k] = True
    return np.bincount(doc[repeated], minlength=texts)


def measures(docs: DataFrame, vocabularies: Sequence[str]) -> DataFrame:
    """Word counts and vocabulary fit of every row of ``docs(doc_id, text, lang)``.

    ``vocabularies`` are the paths of rank files on the driver.
    """
    files = []
    for path in vocabularies:
        with open(path, "rb") as file:
            files.append(file.read())
    ranks = docs.sparkSession.sparkContext.broadcast(files)
    figures = fit_columns(len(files))

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encodings = [_encoding(file) for file in ranks.value]
        for batch, column in slices(batches):
            text, ends = data(column)
            starts, stops = words(text, ends, NON_SPACE)
            doc = np.searchsorted(ends, starts, "right") - 1

            def total(flags: np.ndarray) -> np.ndarray:
                return np.diff(np.r_[0, np.cumsum(flags)][ends])

            scripts = np.stack([total(_SCRIPT_OF[text] == k) for k in range(1, len(SCRIPTS))])
            script = np.where(scripts.any(axis=0), scripts.argmax(axis=0) + 1, 0)
            whole = [t.as_py() for t in column]
            decoded = [t.decode("utf-8", "replace") for t in whole]
            fit = [values for encoding in encodings for values in zip(*(token_fit(t, encoding) for t in decoded))]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1), pa.array([SCRIPTS[k] for k in script]),
                pa.array(np.bincount(doc, minlength=len(column))),
                pa.array(total((NON_SPACE & CHARACTER_STARTS)[text])), pa.array(total(SYMBOLS[text])),
                pa.array([_duplicate_lines(t) for t in whole], pa.int64()),
                pa.array(_repeated_words(Hasher(text)(starts, stops), doc, len(column))),
                *(pa.array(values, pa.float64()) for values in fit)],
                ["doc_id", "lang", "script", *COUNTS, *figures])

    schema = ["doc_id long, lang string, script string", *(f"{c} long" for c in COUNTS), *(f"{c} double" for c in figures)]
    return docs.select("doc_id", "lang", "text").mapInArrow(of, ", ".join(schema))


def judged(docs: DataFrame, vocabularies: Sequence[str]) -> DataFrame:
    """``measures`` with ``base_failed`` and ``kept``."""
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    rows = materialize(measures(docs, vocabularies).withColumns(
        {"base_failed": failed, "kind": F.coalesce("lang", "script")}))
    figures = fit_columns(len(vocabularies))

    marked = _with_bands(_with_bands(rows, "kind", figures), "script", figures)
    medians = marked.where(~F.col("base_failed")).groupBy("kind").agg(*(
        F.percentile_approx(_distance("script", m), 0.5, 1000).alias(f"{m}_median") for m in figures))
    marked = marked.join(broadcast_if_small(materialize(medians)), "kind", "left")
    own_share = F.col("kind_size") / (F.col("kind_size") + EVEN_GROUP)
    inside = F.lit(True)
    for m in figures:
        width = WIDTHS[m.rsplit("_", 1)[0]]
        own, script, median = F.col(f"kind_{m}_band"), F.col(f"script_{m}_band"), F.col(f"{m}_median")
        own_slack = width * (own[1] - own[0])
        script_slack = width * (script[1] - script[0]) * (1 + EVEN_GROUP / F.col("script_size"))

        def limit(of_own: Column, of_script: Column) -> Column:
            return own_share * _value("kind", m, of_own) + (1 - own_share) * _value("script", m, of_script)

        inside = inside & F.col(m).between(limit(own[0] - own_slack, F.least(script[0], median) - script_slack),
                                           limit(own[1] + own_slack, F.greatest(script[1], median) + script_slack))
    return marked.select(*rows.columns, (~F.col("base_failed") & F.coalesce(inside, F.lit(True))).alias("kept"))


def _short() -> Column:
    """Grows as texts get shorter; figures of vocabulary fit are close to linear in it."""
    return 1 / F.sqrt(F.greatest("n_words", F.lit(1)))


def _distance(key: str, m: str) -> Column:
    """How far a figure is from the line of its group; short texts scatter more and count less."""
    return (F.col(m) - F.col(f"{key}_{m}_level") - F.col(f"{key}_{m}_slope") * _short()) / F.sqrt(_short())


def _value(key: str, m: str, distance: Column) -> Column:
    """The figure that a document of this length has at a distance from the line of its group."""
    return F.col(f"{key}_{m}_level") + F.col(f"{key}_{m}_slope") * _short() + distance * F.sqrt(_short())


def _with_bands(rows: DataFrame, key: str, figures: Sequence[str]) -> DataFrame:
    """``rows`` with the size, lines and quartiles of their group by ``key``, over documents that pass the base rules."""
    sound = rows.where(~F.col("base_failed"))
    # Texts of a single length have no slope.
    slopes = {m: F.coalesce(F.regr_slope(m, _short()), F.lit(0.0)) for m in figures}
    lines = broadcast_if_small(materialize(sound.groupBy(key).agg(
        F.count(F.lit(1)).alias(f"{key}_size"), *(slopes[m].alias(f"{key}_{m}_slope") for m in figures),
        *((F.avg(m) - slopes[m] * F.avg(_short())).alias(f"{key}_{m}_level") for m in figures))))
    quartiles = F.array(F.lit(0.25), F.lit(0.75))
    bands = materialize(sound.join(lines, key).groupBy(key).agg(*(
        F.percentile_approx(_distance(key, m), quartiles, 1000).alias(f"{key}_{m}_band") for m in figures)))
    return rows.join(lines, key, "left").join(broadcast_if_small(bands), key, "left")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Word counts, vocabulary fit and verdict for every document."""
    vocabularies = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in VOCABULARIES]
    return judged(spark.read.parquet(f"{root}/documents.parquet"), vocabularies).select(
        "doc_id", *COUNTS, "base_failed", "kept", *fit_columns(len(vocabularies)))
