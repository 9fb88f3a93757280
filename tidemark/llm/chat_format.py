"""Chat formatting: a state machine over roles and a declarative template.

Each turn becomes text segments with a flag that says whether the trained model
is scored on them. Control strings inside a turn's own text are broken up by a
backslash, which reading reverses, so no text can pose as a turn boundary.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Turn:
    """What stands before and after a role's text, and whether the text is scored."""

    before: str
    after: str
    scored: bool = False


@dataclass(frozen=True)
class Template:
    """Markup for each role, and which role may follow which ('' is the start)."""

    turns: dict[str, Turn]
    follows: dict[str, tuple[str, ...]]
    role_marks: tuple[str, str] = ("[ROLE]", "[/ROLE]")
    last: tuple[str, ...] = ("assistant",)
    controls: re.Pattern = field(init=False)

    def __post_init__(self):
        marks = {*self.role_marks}
        for turn in self.turns.values():
            marks |= {*turn.before.split(), *turn.after.split()}
        object.__setattr__(self, "controls", re.compile("|".join([r"\\", *map(re.escape, sorted(marks, key=len, reverse=True))])))

    def escape(self, text: str) -> str:
        """Double backslashes and put one after the first character of each control string."""
        return self.controls.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """Text segments of one turn; a role without markup is named inside role marks."""
        turn = self.turns.get(role)
        if turn is None:
            opening, closing = self.role_marks
            return [(f"{opening} {self.escape(role)} {closing} ", False), (self.escape(text), False), (f" {closing}", False)]
        return [(turn.before, False), (self.escape(text), turn.scored), (turn.after, False)]

    def parse(self, formatted: str) -> tuple[str, str]:
        """Role and text of one formatted turn."""
        for role, turn in self.turns.items():
            if formatted.startswith(turn.before) and formatted.endswith(turn.after):
                return role, unescape(formatted[len(turn.before):len(formatted) - len(turn.after)])
        opening, closing = self.role_marks
        role, _, text = formatted[len(opening) + 1:].partition(f" {closing} ")
        return unescape(role), unescape(text[:-len(closing) - 1])


def unescape(text: str) -> str:
    """Reverse ``Template.escape``."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


INSTRUCTION_TEMPLATE = Template(
    turns={
        "system": Turn("[SYS] ", " [/SYS]"),
        "user": Turn("[INST] ", " [/INST]"),
        "assistant": Turn("<s> ", " </s>", scored=True),
    },
    follows={"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)},
)

SEGMENTS = pa.list_(pa.struct([("text", pa.string()), ("scored", pa.bool_())]))


def _in_order(rows: DataFrame, conversation: str, *order: str) -> DataFrame:
    return rows.repartition(conversation).sortWithinPartitions(conversation, *order)


def format_chats(turns: DataFrame, template: Template = INSTRUCTION_TEMPLATE, conversation: str = "conv_id") -> DataFrame:
    """Format every turn of ``turns`` (conversation, turn, role, text).

    Returns one row per input row: the conversation's id, ``position`` (from 0,
    by turn, then role and text where turns tie; null turns first), ``segments``
    (text and ``scored``) and ``in_order``: whether the roles up to this turn are
    a sequence the template allows. Turns out of order are formatted too. A null
    text or role counts as empty; rows with a null id form one conversation.
    Rows stream through in order, so the length of a conversation needs no memory.
    """
    key = turns.schema[conversation]
    rows = _in_order(turns.select(conversation, "turn", "role", "text"), conversation, "turn", "role", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, position, state, in_order = object(), 0, "", True
        for batch in batches:
            positions, segments, flags = [], [], []
            ids, roles, texts = (batch.column(c).to_pylist() for c in (0, 2, 3))
            for conv, role, text in zip(ids, roles, texts, strict=True):
                if conv != current:
                    current, position, state, in_order = conv, 0, "", True
                role = role or ""
                in_order = in_order and role in template.follows.get(state, ())
                positions.append(position)
                flags.append(in_order)
                segments.append([{"text": t, "scored": s} for t, s in template.segments(role, text or "")])
                state, position = role, position + 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(positions, pa.int64()), pa.array(segments, SEGMENTS), pa.array(flags, pa.bool_())],
                [conversation, "position", "segments", "in_order"])

    kind = key.dataType.simpleString()
    return rows.mapInArrow(run, f"`{conversation}` {kind}, position long, segments array<struct<text:string,scored:boolean>>, in_order boolean")


def chat_digests(formatted: DataFrame, template: Template = INSTRUCTION_TEMPLATE, conversation: str = "conv_id") -> DataFrame:
    """Read formatted conversations back and sum up each in one row.

    ``turns_sha256`` covers role, newline, text, newline of every turn;
    ``loss_chars`` and ``loss_sha256`` cover the unescaped scored text;
    ``formatted_chars`` counts the characters of all segments; ``valid`` says that
    the roles follow the template and end with one it may end with.
    """
    rows = _in_order(formatted.select(conversation, "position", "segments", "in_order"), conversation, "position")
    names = [conversation, "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "valid"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple] = []
        kind = None
        current, began = None, False
        turns = turns_sha = loss = loss_sha = chars = valid = role = None

        def finish():
            done.append((current, turns, turns_sha.hexdigest(), loss, loss_sha.hexdigest(), chars, valid and role in template.last))

        def packed():
            kinds = [kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_()]
            out = pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done, strict=True), kinds, strict=True)], names)
            done.clear()
            return out

        for batch in batches:
            kind = batch.schema.field(0).type
            for conv, segments, in_order in zip(*(batch.column(c).to_pylist() for c in (0, 2, 3)), strict=True):
                if not began or conv != current:
                    if began:
                        finish()
                    current, began, turns, loss, chars = conv, True, 0, 0, 0
                    turns_sha, loss_sha = hashlib.sha256(), hashlib.sha256()
                whole = "".join(s["text"] for s in segments)
                role, text = template.parse(whole)
                turns_sha.update(f"{role}\n{text}\n".encode())
                scored = "".join(unescape(s["text"]) for s in segments if s["scored"])
                loss_sha.update(scored.encode())
                turns, loss, chars, valid = turns + 1, loss + len(scored), chars + len(whole), in_order
            if done:
                yield packed()
        if began:
            finish()
            yield packed()

    kind = formatted.schema[conversation].dataType.simpleString()
    return rows.mapInArrow(run, f"`{conversation}` {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, valid boolean")
