"""Row rules: named predicates that keep a row or set it aside with a reason.

A rule whose predicate is null (for example ``contains`` on a null column)
counts as failed, as a SQL ``WHERE`` would treat it.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FAILED_RULE = "failed_rule"


@dataclass(frozen=True)
class Rule:
    """A named predicate; rows for which it is not true fail it."""

    name: str
    keep: Column


def not_null(col: str, name: str | None = None) -> Rule:
    return Rule(name or f"{col} null", F.col(col).isNotNull())


def not_containing_any(col: str, literals: Iterable[str], name: str) -> Rule:
    cond = None
    for lit in literals:
        c = F.col(col).contains(lit)
        cond = c if cond is None else (cond | c)
    return Rule(name, ~cond)


def not_like_any(col: str, patterns: Iterable[str], name: str) -> Rule:
    cond = None
    for p in patterns:
        c = F.col(col).like(p)
        cond = c if cond is None else (cond | c)
    return Rule(name, ~cond)


def not_in(col: str, values: Iterable[str], name: str) -> Rule:
    return Rule(name, ~F.col(col).isin(list(values)))


def has_length(col: str, n: int, name: str) -> Rule:
    return Rule(name, F.length(F.col(col)) == n)


def first_failed_rule(rules: Sequence[Rule]) -> Column:
    """Name of the first rule a row fails, or null when it passes them all."""
    return F.coalesce(*[F.when(~F.coalesce(r.keep, F.lit(False)), F.lit(r.name)) for r in rules])


def apply_rules(df: DataFrame, rules: Sequence[Rule]) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows passing every rule and rows failing one.

    The kept rows come from a plain conjunction of the rule predicates, which
    Catalyst splits and pushes into the scan (null checks, for example, reach
    the Parquet reader); a null predicate drops the row just as a failed one
    does.  The rejected frame carries ``failed_rule``, the first rule the row
    failed.  Kept plus rejected is exactly the input.
    """
    kept = keep_passing(df, rules)
    rejected = df.withColumn(FAILED_RULE, first_failed_rule(rules)).where(F.col(FAILED_RULE).isNotNull())
    return kept, rejected


def keep_passing(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rows for which every rule is true, as one conjunctive filter."""
    cond = None
    for r in rules:
        cond = r.keep if cond is None else (cond & r.keep)
    return df if cond is None else df.where(cond)
