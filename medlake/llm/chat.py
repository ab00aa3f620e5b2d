"""Chat formatting with Spark SQL functions: a state machine checks the turns, a template turns them into segments.

Everything between the template's control strings is text. Where a text holds a control string itself, a backslash goes
after its first character (and after any that a text already has there), so no text can end or begin a turn, and taking
one backslash away restores it exactly.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """How turns are written, which texts bear loss, and which role may follow which ("" begins a conversation)."""

    openings: dict[str, str] = field(
        default_factory=lambda: {"system": "### System: ", "user": "### User: ", "assistant": "### Assistant: "}
    )
    other: str = "### Role "  # followed by the role, URL-encoded, and ": "
    closing: str = "</turn>"
    loss: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)
        }
    )
    last: tuple[str, ...] = ("assistant",)

    def place(self, backslash: str) -> str:
        """Pattern for the place after a control string's first character; ``backslash`` is what it takes there."""
        strings = [*self.openings.values(), self.other, self.closing]
        quoted = lambda text: re.sub(r"([^\w\s])", r"\\\1", text)
        return "|".join(f"(?<={quoted(x[0])}){backslash}(?=\\\\*{quoted(x[1:])})" for x in strings)

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, F.lit(self.place("")), F.lit("\\\\"))

    def restore(self, text: Column) -> Column:
        return F.regexp_replace(text, F.lit(self.place("\\\\")), F.lit(""))


def format_chats(rows: DataFrame, template: Template = Template()) -> DataFrame:
    """``conv_id``, ``valid``, ``segments`` (``text`` and whether it bears ``loss``) and ``formatted`` of each conversation.

    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``; equal turns are ordered by role and text. A null text is
    empty and a null role has no name. A conversation whose roles break the template's order, such as one with repeated
    rows or an unknown role, is written all the same, with ``valid`` false.
    """
    text, role = F.coalesce(F.col("text"), F.lit("")), F.coalesce(F.col("role"), F.lit(""))
    turns = rows.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", role.alias("role"), text.alias("text")))).alias("turns")
    )

    def step(state: Column, turn: Column) -> Column:
        allowed = F.lit(False)
        for before, roles in template.follows.items():
            allowed = allowed | ((state == before) & turn["role"].isin(*roles))
        return F.when(allowed, turn["role"]).otherwise(F.lit("?"))  # no role follows "?"

    def write(turn: Column) -> Column:
        opening = F.concat(F.lit(template.other), F.url_encode(turn["role"]), F.lit(": "))
        for name, control in template.openings.items():
            opening = F.when(turn["role"] == name, F.lit(control)).otherwise(opening)
        parts = [
            (opening, F.lit(False)),
            (template.escape(turn["text"]), turn["role"].isin(*template.loss)),
            (F.lit(template.closing), F.lit(False)),
        ]
        return F.array(*(F.struct(text.alias("text"), loss.alias("loss")) for text, loss in parts))

    return (
        turns.withColumn("valid", F.aggregate("turns", F.lit(""), step).isin(*template.last))
        .withColumn("segments", F.flatten(F.transform("turns", write)))
        .withColumn("formatted", F.array_join("segments.text", ""))
        .drop("turns")
    )


def read_turns(formatted: Column, template: Template = Template()) -> Column:
    """The turns that a formatted conversation holds, as an array of ``role`` and ``text``."""
    written = F.split(formatted, re.sub(r"([^\w\s])", r"\\\1", template.closing))

    def read(turn: Column) -> Column:
        named = F.substr(turn, F.lit(len(template.other) + 1))
        role = F.url_decode(F.substring_index(named, ": ", 1))
        text = F.substr(named, F.locate(": ", named) + 2)
        for name, control in template.openings.items():
            opened = F.startswith(turn, F.lit(control))
            role = F.when(opened, F.lit(name)).otherwise(role)
            text = F.when(opened, F.substr(turn, F.lit(len(control) + 1))).otherwise(text)
        return F.struct(role.alias("role"), template.restore(text).alias("text"))

    return F.transform(F.slice(written, F.lit(1), F.size(written) - 1), read)


def chat_digests(conversations: DataFrame, template: Template = Template()) -> DataFrame:
    """What can be read back from each formatted conversation: its turns, and the text that bears loss."""
    formatted = format_chats(conversations, template)
    trained = F.array_join(
        F.transform(F.filter("segments", lambda x: x["loss"]), lambda x: template.restore(x["text"])), ""
    )
    whole = F.array_join(
        F.transform("read", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))), ""
    )
    return (
        formatted.withColumn("read", read_turns(F.col("formatted"), template))
        .withColumn("trained", trained)
        .select(
            "conv_id",
            F.size("read").cast("long").alias("n_turns"),
            F.sha2(whole, 256).alias("turns_sha256"),
            F.length("trained").cast("long").alias("loss_chars"),
            F.sha2("trained", 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
            "valid",
        )
    )
