"""Conversations as training text, with a mask of what the model learns to say.

A template declares the marks of a turn, the roles that count for the loss, and
a finite-state machine over roles.  Each conversation is checked against the
machine and becomes a list of segments of text, each with its own loss flag.
Marks that occur inside a text are escaped, so a text can never end a turn or
start one, and the formatted text can be read back exactly.

A conversation is one value by nature; nothing larger is ever gathered.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class ChatTemplate(NamedTuple):
    """Marks around the role and after the text, roles under the loss, and the steps (state, role) -> state."""

    role_start: str
    role_end: str
    turn_end: str
    learnt: tuple[str, ...]
    steps: dict[tuple[str, str], str]
    start: str
    accepted: tuple[str, ...]


TEMPLATE = ChatTemplate(
    "[INST]", "[/INST]", "</s>", ("assistant",),
    {("start", "system"): "ready", ("start", "user"): "asked", ("ready", "user"): "asked",
     ("asked", "assistant"): "answered", ("answered", "user"): "asked"},
    "start", ("answered",))
ESCAPE = "\\"


def escaped(text: Column, template: ChatTemplate = TEMPLATE) -> Column:
    """Break every mark inside a text with a backslash after its first character, and double backslashes."""
    out = F.replace(text, F.lit(ESCAPE), F.lit(ESCAPE * 2))
    for mark in sorted({template.role_start, template.role_end, template.turn_end}):
        out = F.replace(out, F.lit(mark), F.lit(mark[0] + ESCAPE + mark[1:]))
    return out


def unescaped(text: Column) -> Column:
    """The text as it was: each backslash goes and the character after it stays."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def formatted(messages: DataFrame, template: ChatTemplate = TEMPLATE) -> DataFrame:
    """(conv_id, segments, text, valid) for each conversation of ``messages`` (conv_id, turn, role, text).

    ``segments`` holds (text, loss) in order and ``text`` joins them; ``valid``
    tells whether the roles follow the template's machine.  Every row becomes a
    turn, whatever its role.  Turns without a number come last; equal numbers
    are ordered by role and text.  NULL roles and texts count as empty.
    """
    turn = F.struct(F.col("turn").isNull().alias("unnumbered"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    turns = messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def segments(t: Column) -> Column:
        head = F.concat(F.lit(template.role_start), escaped(t["role"], template), F.lit(template.role_end))
        parts = [(head, F.lit(False)), (escaped(t["text"], template), t["role"].isin(*template.learnt)),
                 (F.lit(template.turn_end), F.lit(False))]
        return F.array(*(F.struct(text.alias("text"), loss.alias("loss")) for text, loss in parts))

    steps = F.create_map(*(F.lit(x) for (state, role), after in template.steps.items() for x in (f"{state} {role}", after)))
    state = F.aggregate("turns", F.lit(template.start), lambda s, t: F.coalesce(
        F.element_at(steps, F.concat_ws(" ", s, t["role"])), F.lit("refused")))
    return turns.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"),
                        state.isin(*template.accepted).alias("valid")).select(
        "conv_id", "segments", F.array_join(F.col("segments.text"), "").alias("text"), "valid")


def read_back(chats: DataFrame, template: ChatTemplate = TEMPLATE) -> DataFrame:
    """(conv_id, turns, learnt, text, valid): roles and texts read from the formatted text, and the text under the loss."""
    pieces = F.split("text", F.lit("\\Q" + template.turn_end + "\\E"))
    turns = F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), lambda t: F.struct(
        unescaped(F.substring_index(F.substr(t, F.lit(len(template.role_start) + 1)), template.role_end, 1)).alias("role"),
        unescaped(F.substr(t, F.locate(template.role_end, t) + len(template.role_end))).alias("text")))
    learnt = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")
    return chats.select("conv_id", turns.alias("turns"), learnt.alias("learnt"), "text", "valid")


def digests(messages: DataFrame) -> DataFrame:
    """Checksums of each conversation, taken from its formatted text and loss mask."""
    line = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read_back(formatted(messages)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(line, ""), 256).alias("turns_sha256"), F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"), F.length("text").cast("long").alias("formatted_chars"), "valid")
