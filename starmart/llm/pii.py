"""Personal data in whole texts: strict patterns, and boosted trees for what patterns cannot tell.

Four kinds have a format that can be checked (mail addresses, IP addresses,
card numbers, international phone numbers); every valid match is a span.
Beyond these, a wide generator for each kind, and one for credentials, proposes
whatever may be personal data in another format; proposals may overlap.
Boosted trees judge each by its format and by the words before it, and a
threshold for each kind, calibrated for precision, selects.

No text comes with marked personal data, so made-up values are planted behind
words of the real texts, in formats that the strict patterns do not know.  They
and made-up dates and numbers are learned from, beside all real proposals, which
count as harmless unless a checksum or the name before them speaks against it.

All of it is column expressions: a row's spans come from its own text, without
a shuffle.  Null texts count as empty.  Repeated rows get a row each.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.session import materialize

# Patterns of the base kinds, in the order they are reported.  They match from the start of a run of
# their characters (or right after the match before), so that a long run is read once.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone", "secret")

# What may be personal data of each kind besides the strict matches.
_NAMED = r"(?i:password|passwd|pwd|passphrase|secret|token|api[_ -]?key)"
WIDE = {
    "email": r"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]{1,64}+ ?[(\[{]at[)\]}] ?[A-Za-z0-9-]++(?: ?(?:\.|[(\[{]dot[)\]}]) ?[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9A-Za-z:])(?:[0-9A-Fa-f]{0,4}:){3,7}[0-9A-Fa-f]{1,4}(?![0-9A-Za-z:])",
    "card": r"(?<![0-9A-Za-z])[0-9](?:[ ._/-]?[0-9]){12,18}+(?![0-9A-Za-z])",
    "phone": r"(?<![0-9A-Za-z+])[(]?[0-9](?:[ ()./-]{0,2}[0-9]){6,14}+(?![0-9A-Za-z])",
    "secret": r"(?<![A-Za-z0-9_/+-])(?=[A-Za-z_/+-]*+[0-9])[A-Za-z0-9_/+-]{12,}+"
              rf"|(?<=[:=][ \"']{{0,2}})(?<={_NAMED}[\"']?\s?[:=]\s?[\"']?)[^\s\"',;<>]{{5,}}+",
}

_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_ISSUED = r"^(?:AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|sk_live_[A-Za-z0-9]{24,}|xox[abp]-[A-Za-z0-9-]{10,})$"
_CONTEXT = 24
_CUES = {
    "secret_cue": r"(?i)(?:pass(?:word|wd|phrase)?|pwd|secret|token|key|auth|bearer|credential)\W{0,4}$",
    "phone_cue": r"(?i)\b(?:phone|tel|telephone|telefon|call|mobile|mobil|cell|fax|whatsapp|text me)\b[^0-9]{0,8}$",
    "card_cue": r"(?i)\b(?:card|visa|mastercard|amex|credit|debit|karte|carte)\b[^0-9]{0,10}$",
    "other_number": r"(?i)\b(?:order|invoice|serial|part|isbn|id|no|number)\b[^0-9]{0,4}$",
    "assigned": r"[:=]\s*[\"']?$",
}

# Made-up values: kind, whether personal, digits or letters (a) of each part, its form, and words that may come before.
PLANTED = (
    ("phone", 1, "3 3 4", "($1) $2-$3", "call ,phone: ,tel. ,"), ("phone", 1, "3 3 4", "$1-$2-$3", "mobile ,call me at ,"),
    ("phone", 1, "3 3 4", "$1.$2.$3", "phone ,fax: "), ("phone", 1, "3 7", "0$1 $2", "tel: ,telefon ,call "),
    ("phone", 1, "2 2 2 2", "06 $1 $2 $3 $4", "tel. ,mobile: ,"), ("phone", 0, "2 2 2", "20$1-0$2-1$3", "on ,since ,"),
    ("phone", 0, "8", "$1", "order ,no. ,invoice ,"), ("phone", 0, "2 2", "19$1-20$2", "from ,in "),
    ("phone", 0, "3 2 4 1", "978-$1-$2-$3-$4", "isbn ,"), ("card", 1, "4 4 4 3", "$1.$2.$3.$4", "card ,visa: ,"),
    ("card", 1, "4 4 4 3", "$1/$2/$3/$4", "credit card ,"), ("card", 1, "4 4 4 3", "$1_$2_$3_$4", "card: ,"),
    ("card", 0, "4 4 4 4", "$1.$2.$3.$4", "serial ,part no. "), ("card", 0, "14", "$1", "at ,id "),
    ("secret", 1, "a6 1", "$1$2", "password: ,pwd=,passwd = "), ("secret", 1, "a5 3", "$1!$2", "password is: ,secret: "),
    ("secret", 1, "a9 3 a8", "$1$2$3", "token=,api_key: ,key = "), ("secret", 1, "4 a8 5", "$1$2$3", "password=,secret="),
    ("secret", 0, "a8 2", "chapter-$1-$2", "see ,"), ("secret", 0, "a6 a5 2", "/$1/$2/$3", "in ,"),
    ("email", 1, "a6 a7", "$1 (at) $2.com", "mail ,write to ,"), ("email", 1, "a6 a7", "$1 [at] $2 [dot] org", "contact: ,"),
    ("email", 0, "a4 a5", "$1[at]$2.x", "array ,"), ("ip", 1, "4 2 4 4", "2001:$1:$2::$3:$4", "from ,host ,"),
    ("ip", 0, "2 2 2", "1$1:$2:1$3:00", "at ,time "),
)

# Something is planted in every text, and more in each where that gives fewer values than this; the
# precision that each kind's threshold has to reach on a part of what is learned from.
LEAST_PLANTED = 7_500
PRECISION = 0.98
TREES = 10
DEPTH = 4
FEATURES = ("kind", "length", "digits", "upper", "lower", "changes", "distinct", "groups", "hexadecimal", "checksum",
            *_CUES)

# Matches are numbered in blocks: what a step adds to is copied, so it has to stay short.
_BLOCK = 128
_MARK = "\u0001"  # around matches; where a text holds it, another control character stands in for it


def _split(text: Column, pattern: str) -> Column:
    """The text cut before and after every match, so that each second part is a match."""
    return F.split(F.regexp_replace(F.translate(text, _MARK, "\u0002"), pattern, f"{_MARK}$0{_MARK}"), _MARK, -1)


def _once(value: Column, of: Callable[[Column], Column]) -> Column:
    """``of(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), of)[0]


def _running(lengths: Column, start: Column) -> Column:
    """Where each of some lengths ends, from ``start`` on."""
    first = F.struct(start.alias("at"), F.array().cast("array<int>").alias("ends"))
    return F.aggregate(lengths, first, lambda state, size: F.struct(
        (state["at"] + size).alias("at"), F.concat(state["ends"], F.array(state["at"] + size)).alias("ends")),
        lambda state: state["ends"])


def matches(text: Column, pattern: str) -> Column:
    """Matches from left to right: ``start``, ``end`` (in code points), ``value`` and the text ``before``."""
    def places(lengths: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(lengths) - 1) / _BLOCK).cast("int")),
                             lambda block: F.slice(lengths, block * _BLOCK + 1, _BLOCK))
        totals = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), lambda total, size: total + size))
        starts = F.zip_with(_running(totals, F.lit(0)), totals, lambda end, size: end - size)
        return F.flatten(F.zip_with(blocks, starts, _running))

    def of(parts: Column) -> Column:
        ends = _once(F.transform(parts, F.length), places)
        return F.transform(F.filter(F.arrays_zip(
            ends.alias("end"), parts.alias("value"), F.concat(F.array(F.lit("")), parts).alias("before")),
            lambda m, i: (i % 2 == 1) & m["end"].isNotNull()), lambda m: F.struct(
            (m["end"] - F.length(m["value"])).alias("start"), m["end"].alias("end"), m["value"].alias("value"),
            F.right(m["before"], F.lit(_CONTEXT)).alias("before")))

    return _once(_split(text, pattern), of)


def _masked(text: Column, pattern: str, valid=None) -> Column:
    """The text with valid matches blotted out; all places stay."""
    def blot(part: Column, place: Column) -> Column:
        hit = place % 2 == 1
        return F.when(hit & valid(part) if valid else hit, F.repeat(F.lit("\u0003"), F.length(part))).otherwise(part)

    return F.array_join(F.transform(_split(text, pattern), blot), "")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    def weighed(digit: Column, place: Column) -> Column:
        twice = digit.cast("int") * (1 + place % 2)
        return F.when(twice > 9, twice - 9).otherwise(twice)

    each = F.transform(F.split(F.reverse(digits), "(?<=[0-9])(?=[0-9])"), weighed)
    return F.aggregate(each, F.lit(0), lambda total, x: total + x) % 10 == 0


def _base_kinds(text: Column) -> dict[str, tuple]:
    """For each base kind: whether a text may hold it (most do not), its pattern and what makes a match valid."""
    return {
        "email": (F.contains(text, F.lit("@")), EMAIL, None),
        "ip": (text.rlike(r"[0-9]\.[0-9]"), IP, lambda value: value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")),
        "card": (text.rlike(CARD), CARD, lambda value: luhn(_digits(value))),
        "phone": (F.contains(text, F.lit("+")), PHONE, lambda value: F.length(_digits(value)).between(8, 15)),
    }


_NONE = "array<struct<start:int,end:int,value:string,before:string>>"


def base_matches(text: Column) -> dict[str, Column]:
    """Valid matches of each base kind."""
    def of(possible: Column, pattern: str, valid) -> Column:
        found = matches(text, pattern)
        found = F.filter(found, lambda m: valid(m["value"])) if valid else found
        return F.when(possible, found).otherwise(F.array().cast(_NONE))

    return {kind: of(*how) for kind, how in _base_kinds(text).items()}


def without_base(text: Column) -> Column:
    """The text with all valid matches of the base kinds blotted out."""
    def without(kind: str) -> Callable[[Column], Column]:
        def of(text: Column) -> Column:
            possible, pattern, valid = _base_kinds(text)[kind]
            return F.when(possible, _masked(text, pattern, valid)).otherwise(text)
        return of

    return reduce(lambda rest, kind: _once(rest, without(kind)), KINDS[:4], text)


def proposals(text: Column) -> Column:
    """What the wide generators find, with ``kind``, its place in KINDS; finds of different kinds may overlap."""
    def of(kind: int, pattern: str) -> Column:
        found = F.transform(matches(text, pattern), lambda m: F.struct(
            F.lit(kind).alias("kind"), *(m[c].alias(c) for c in ("start", "end", "value", "before"))))
        return F.when(text.rlike(pattern), found).otherwise(F.array().cast(_NONE.replace("<start", "<kind:int,start")))

    return F.concat(*(of(KINDS.index(kind), pattern) for kind, pattern in WIDE.items()))


# ---------------------------------------------------------------- trees


def features(token: Column) -> dict[str, Column]:
    """What the trees see of a proposal: its characters, its checksum and the words before it."""
    value, size = token["value"], F.length(token["value"]).cast("double")

    def share(pattern: str) -> Column:
        return F.length(F.regexp_replace(value, pattern, "")) / size

    number = token["kind"].isin(KINDS.index("card"), KINDS.index("phone"))
    columns = (token["kind"].cast("double"), size, share("[^0-9]"), share("[^A-Z]"), share("[^a-z]"),
               F.regexp_count(value, F.lit("[A-Za-z][0-9]")) / size,
               F.size(F.array_distinct(F.split(value, ""))) / size,
               F.regexp_count(value, F.lit("[^0-9A-Za-z]+")).cast("double"),
               value.rlike("^[0-9a-fA-F]+$").cast("double"),
               F.when(number & luhn(_digits(value)), 1.0).otherwise(0.0),
               *(token["before"].rlike(cue).cast("double") for cue in _CUES.values()))
    return dict(zip(FEATURES, columns))


def _tree(node, values: dict[str, Column]) -> Column:
    """A fitted tree as nested conditions."""
    if node.subtreeDepth() == 0:
        return F.lit(float(node.prediction()))
    split = node.split()
    return F.when(values[FEATURES[split.featureIndex()]] <= float(split.threshold()),
                  _tree(node.leftChild(), values)).otherwise(_tree(node.rightChild(), values))


def probability(model: GBTClassificationModel, values: dict[str, Column]) -> Column:
    """The probability that the boosted trees give, as an expression over feature columns."""
    trees = [_tree(tree._java_obj.rootNode(), values) * float(weight)
             for tree, weight in zip(model.trees, model.treeWeights)]
    return 1 / (1 + F.exp(-2 * reduce(lambda a, b: a + b, trees)))


def planted(docs: DataFrame) -> DataFrame:
    """Made-up values behind words of every text: ``token`` and whether it is personal, ``label``."""
    texts = docs.where(F.length("text") > _CONTEXT).select("text", F.xxhash64("text").alias("hash"))
    share = min(len(PLANTED), -(-LEAST_PLANTED // max(1, texts.count())))  # values for each text
    each = []
    for number, (kind, label, parts, form, cues) in enumerate(PLANTED):
        code = F.sha2(F.concat_ws("-", "hash", F.lit(number)), 256)
        drawn, at = [], 1
        for part in parts.split():
            size = int(part.lstrip("a"))
            letters = F.translate(F.substring(code, at, size), "0123456789", "ghijklmnop")
            drawn.append(letters if part[0] == "a" else F.translate(F.substring(code, at, size), "abcdef", "012345"))
            at += size
        pattern = " ".join("(.*)" for _ in drawn)
        value = F.regexp_replace(F.concat_ws(" ", *drawn), f"^{pattern}$", form)
        if kind == "card" and label:  # the digit that makes the checksum right
            last = F.filter(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: F.concat(value, d.cast("string"))),
                            lambda whole: luhn(_digits(whole)))[0]
            value = last
        words = F.split(F.lit(cues), ",")
        cue = F.element_at(words, (F.pmod(F.xxhash64("hash", F.lit(number)), F.size(words)) + 1).cast("int"))
        place = F.pmod("hash", F.length("text") - _CONTEXT).cast("int") + 1
        before = F.concat(F.substring("text", place, F.lit(_CONTEXT)), F.lit(" "), cue)
        own = F.pmod(F.col("hash") % len(PLANTED) + number, F.lit(len(PLANTED))) < share
        each.append(F.when(own, F.struct(F.struct(
            F.lit(KINDS.index(kind)).alias("kind"), value.alias("value"),
            F.right(before, F.lit(_CONTEXT)).alias("before")).alias("token"), F.lit(float(label)).alias("label"))))
    # Copies of a text hold equal values, which count once.
    return texts.select(F.explode(F.array_compact(F.array(*each))).alias("p")).select("p.*").distinct()


def train(docs: DataFrame) -> tuple[GBTClassificationModel, list[float]] | None:
    """Trees, and a threshold for each kind; None if there is no text to plant in."""
    text = F.coalesce("text", F.lit(""))
    found = docs.select(F.explode(proposals(text)).alias("t")).select(
        F.struct("t.kind", "t.value", "t.before").alias("token"))
    suspicious = F.col("token.value").rlike(_ISSUED) | F.col("token.before").rlike(rf"{_NAMED}[\"']?\s?[:=]\s?[\"']?$") | (
        (F.col("token.kind") == KINDS.index("card")) & luhn(_digits(F.col("token.value")))) | (
        F.col("token.before").rlike(_CUES["phone_cue"])) | F.col("token.kind").isin(0, 1)
    # Equal tokens count once, so that copies of a text do not outweigh others.
    harmless = found.where(~suspicious).distinct()
    rows = planted(docs).withColumn("real", F.lit(False)).unionByName(
        harmless.withColumns({"label": F.lit(0.0), "real": F.lit(True)}))
    # Tokens that look alike to the trees are one row, however many there are.
    alike = materialize(rows.select(
        "label", "real", (F.pmod(F.xxhash64("token"), F.lit(4)) == 0).alias("judges"),
        *(c.alias(n) for n, c in features(F.col("token")).items())).groupBy("label", "real", "judges", *FEATURES).agg(
        F.count(F.lit(1)).alias("n")))
    sizes = dict(map(tuple, alike.groupBy("real").agg(F.sum("n")).collect()))
    # Real proposals weigh as much as planted values, or less if there are few.
    weight = sizes.get(False, 0) / max(sizes.get(True, 0), LEAST_PLANTED)
    alike = alike.withColumn("weight", F.col("n") * F.when(F.col("real"), weight).otherwise(1.0))
    learned = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(alike.where("not judges and weight > 0"))
    if learned.select("label").distinct().count() < 2:
        return None
    model = GBTClassifier(weightCol="weight", maxIter=TREES, maxDepth=DEPTH, seed=7, stepSize=0.3).fit(learned)
    judged = alike.where("judges").select(
        "kind", "label", "weight", F.floor(probability(model, {n: F.col(n) for n in FEATURES}) * 100).alias("percent"))
    above = Window.partitionBy("kind").orderBy(F.col("percent").desc())  # at most 101 rows
    counted = judged.groupBy("kind", "percent").agg(F.sum(F.col("label") * F.col("weight")).alias("right"), F.sum("weight").alias("n")).select(
        "kind", "percent", (F.sum("right").over(above) / F.sum("n").over(above)).alias("precision"))
    lowest = {int(kind): percent / 100 for kind, percent in counted.where(F.col("precision") >= PRECISION).groupBy(
        "kind").agg(F.min("percent")).collect()}
    return model, [max(0.5, lowest.get(kind, 0.99)) for kind in range(len(KINDS))]


# ---------------------------------------------------------------- spans


def with_spans(docs: DataFrame) -> DataFrame:
    """``row`` (all columns of ``docs``) and ``spans``: ``kind`` (its place in KINDS), ``start``, ``end`` and ``strict``."""
    trained = train(docs)
    text = F.coalesce("row.text", F.lit(""))
    found = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))

    def span(m: Column, kind: Column, strict: bool) -> Column:
        return F.struct(kind.alias("kind"), m["start"].alias("start"), m["end"].alias("end"), F.lit(strict).alias("strict"))

    def strict(kind: int, found: Column) -> Column:
        return F.transform(found, lambda m: span(m, F.lit(kind), True))

    base = F.concat(*(strict(KINDS.index(kind), matched) for kind, matched in base_matches(text).items()))
    if trained is None:
        return found.select("row", base.alias("spans"))
    model, thresholds = trained
    # Features first, then the trees over them, so that each feature is computed once.
    measured = F.transform(proposals(F.col("rest")), lambda m: F.struct(
        m["start"].alias("start"), m["end"].alias("end"), *(c.alias(n) for n, c in features(m).items())))
    found = found.select("row", base.alias("base"), without_base(text).alias("rest")).select(
        "row", "base", measured.alias("proposed"))
    threshold = F.array(*map(F.lit, thresholds))
    chosen = F.filter("proposed", lambda m: probability(model, {n: m[n] for n in FEATURES}) >= F.get(
        threshold, m["kind"].cast("int")))
    return found.select("row", F.concat("base", F.transform(chosen, lambda m: span(m, m["kind"].cast("int"), False))).alias("spans"))


def redacted(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind in brackets."""
    text, names = F.col("row.text"), F.array(*map(F.lit, KINDS))
    ordered = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"], s["end"], s["kind"])))

    def step(state: Column, span: Column) -> Column:
        start, end, kind = (span[f] for f in ("start", "end", "kind"))
        between = F.substring(text, state["at"] + 1, start - state["at"])
        new = F.concat(state["out"], between, F.lit("["), F.upper(F.element_at(names, kind + 1)), F.lit("]"))
        return F.struct(F.greatest(state["at"], end).alias("at"),
                        F.when(start >= state["at"], new).otherwise(state["out"]).alias("out"))

    clean = F.aggregate(ordered, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step, lambda state: F.concat(
        state["out"], F.substring(text, state["at"] + 1, F.length(text))))
    replaced = F.when(F.size("spans") > 0, clean).otherwise(text)
    return with_spans(docs).select(*(replaced.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: counts of the base kinds, and all spans as text."""
    found = with_spans(spark.read.parquet(f"{root}/documents.parquet"))

    def listed(spans: Column) -> Column:
        names = F.array(*map(F.lit, KINDS))
        return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
            ":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["strict"] & (s["kind"] == kind))).cast("long")

    return found.select(
        F.col("row.doc_id").alias("doc_id"), *(count(k).alias(f"n_{KINDS[k]}") for k in range(4)),
        F.sha2(listed(F.filter("spans", lambda s: s["strict"])), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))
