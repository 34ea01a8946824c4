"""Conversations as training text, with a loss flag for every segment.

A template names the markers around a turn, the roles whose texts are trained
on, and which role may follow which.  A finite-state machine walks the roles
of a conversation and tells whether their order is allowed; conversations out
of order are formatted all the same and flagged.

A marker inside a text is escaped by a backslash after its first character;
one that is escaped already gets another backslash, so the original can always
be restored.

Null roles and texts count as empty.  Rows are ordered by turn, then role and
text, nulls first; repeated rows are repeated turns.  Rows without a
``conv_id`` form one conversation.  An empty table gives an empty result.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Markers before a role, before a text and after it; the roles to learn; the allowed orders of roles."""

    role_marker: str = "<|turn|>"
    text_marker: str = "<|text|>"
    end_marker: str = "<|end|>"
    learned: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.role_marker, self.text_marker, self.end_marker


DEFAULT = ChatTemplate()
_OUT_OF_ORDER = "out of order"


def escaped(text: Column, template: ChatTemplate = DEFAULT) -> Column:
    """``text`` without any marker of the template in it."""
    places = "|".join(rf"(?<={re.escape(m[0])})(?=\\*{re.escape(m[1:])})" for m in template.markers)
    return F.regexp_replace(text, places, r"\\")


def unescaped(text: Column, template: ChatTemplate = DEFAULT) -> Column:
    """What ``escaped`` was given."""
    places = "|".join(rf"(?<={re.escape(m[0])})\\(?=\\*{re.escape(m[1:])})" for m in template.markers)
    return F.regexp_replace(text, places, "")


def in_order(roles: Column, template: ChatTemplate = DEFAULT) -> Column:
    """Whether the machine of the template accepts an array of roles."""
    moves = F.create_map(*(F.lit(x) for role, nexts in template.follows.items() for to in nexts
                           for x in (f"{role}>{to}", to)))
    last = F.aggregate(roles, F.lit(""), lambda state, role: F.coalesce(
        F.element_at(moves, F.concat(state, F.lit(">"), role)), F.lit(_OUT_OF_ORDER)))
    return last != _OUT_OF_ORDER


def formatted(conversations: DataFrame, template: ChatTemplate = DEFAULT) -> DataFrame:
    """``conv_id``, ``segments`` (each with ``text`` and ``loss``) and ``in_order`` for every conversation.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``.  The
    segments' texts one after the other are the formatted conversation.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def segments(t: Column) -> Column:
        opening = F.concat(F.lit(template.role_marker), escaped(t["role"], template), F.lit(template.text_marker))
        return F.array(segment(opening, F.lit(False)),
                       segment(escaped(t["text"], template), t["role"].isin(*template.learned)),
                       segment(F.lit(template.end_marker), F.lit(False)))

    return grouped.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"),
                          in_order(F.col("turns.role"), template).alias("in_order"))


def read_back(output: DataFrame, template: ChatTemplate = DEFAULT) -> DataFrame:
    """``conv_id``, ``formatted``, its ``turns`` (``role`` and ``text``) and the ``learned`` text, all unescaped."""
    def literal(marker: str) -> str:
        return re.escape(marker)

    def turn(part: Column) -> Column:
        sides = F.split(F.substring(part, F.lit(len(template.role_marker) + 1), F.length(part)),
                        literal(template.text_marker), -1)
        return F.struct(unescaped(sides[0], template).alias("role"), unescaped(sides[1], template).alias("text"))

    text = F.array_join("segments.text", "")
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]),
                                       lambda s: unescaped(s["text"], template)), "")
    parts = F.split("formatted", literal(template.end_marker), -1)
    return output.withColumn("formatted", text).select(
        "conv_id", "formatted", "in_order", learned.alias("learned"),
        F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn).alias("turns"))


def digests(conversations: DataFrame, template: ChatTemplate = DEFAULT) -> DataFrame:
    """Sizes and hashes of every conversation as it reads after formatting."""
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_back(formatted(conversations, template), template).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "in_order")
