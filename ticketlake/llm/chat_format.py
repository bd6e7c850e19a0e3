"""Conversations as one training text each, with a loss flag per segment.

A ``ChatTemplate`` declares the marks around a turn, the roles whose words are
learnt and which role may follow which.  A finite-state machine over the roles
checks the turn order.  Control strings inside roles and texts are escaped, so
that nobody can forge a turn and the conversation can be read back unchanged.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Marks, learnt roles and turn order.

    Marks begin with ``<|``, which escaped texts never contain.  ``follows``
    names for each state (``start`` or the role before) the roles that may
    come next; a conversation may end after any turn.
    """

    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>\n"
    learnt: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})


DEFAULT_TEMPLATE = ChatTemplate()


def escape(text: Column) -> Column:
    r"""Backslashes doubled, then ``<|`` written ``<\|``."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"\\([\\|])", "$1")


def _role_escape(role: Column) -> Column:
    """Also keeps the role on one line: a line break is written as a mark of its own."""
    return F.replace(escape(role), F.lit("\n"), F.lit("<\\n>"))


def _role_unescape(role: Column) -> Column:
    return unescape(F.replace(role, F.lit("<\\n>"), F.lit("\n")))


def turns_in_order(roles: Column, template: ChatTemplate = DEFAULT_TEMPLATE) -> Column:
    """Whether the machine accepts a list of roles; it ends in a null state at the first wrong turn."""
    steps = F.create_map(*[F.lit(x) for state, allowed in template.follows.items()
                           for role in allowed for x in (f"{state} {role}", role)])
    return F.aggregate(roles, F.lit("start"),
                       lambda state, role: F.try_element_at(steps, F.concat(state, F.lit(" "), role))).isNotNull()


def format_conversations(turns: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE,
                         id_col: str = "conv_id") -> DataFrame:
    """``(id_col, text, segments, in_order)``, one row per conversation.

    ``turns`` has ``id_col, turn, role, text``.  Turns are taken in ascending
    order, those without a number first, ties by role and text; repeated rows
    stay.  Null roles and texts count as empty, and rows without an id form one
    conversation.  ``segments`` cut ``text`` into pieces with a ``loss`` flag.
    """
    rows = turns.groupBy(F.col(id_col).alias("id")).agg(F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))

    def piece(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    segments = F.flatten(F.transform("turns", lambda t: F.array(
        piece(F.concat(F.lit(template.turn_start), _role_escape(t["role"]), F.lit("\n")), F.lit(False)),
        piece(escape(t["text"]), t["role"].isin(*template.learnt)),
        piece(F.lit(template.turn_end), F.lit(False)))))
    return (rows.select("id", segments.alias("segments"), turns_in_order(F.col("turns.role"), template).alias("in_order"))
            .select(F.col("id").alias(id_col), F.array_join("segments.text", "").alias("text"), "segments", "in_order"))


def read_turns(text: Column, template: ChatTemplate = DEFAULT_TEMPLATE) -> Column:
    """The turns, as an array of (role, text), of a formatted conversation."""
    parts = F.split(text, re.escape(template.turn_end))
    head = len(template.turn_start)

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        return F.struct(_role_unescape(F.substr(role, F.lit(head + 1))).alias("role"),
                        unescape(F.substr(part, F.length(role) + 2)).alias("text"))

    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def learnt_text(segments: Column) -> Column:
    """Everything under the loss mask, unescaped, in order."""
    return unescape(F.array_join(F.filter(segments, lambda s: s["loss"])["text"], ""))
