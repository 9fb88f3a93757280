"""Repairing conversations whose turns are missing, repeated, cut off or out of order, at the least cost.

A repaired conversation is empty, or an optional system turn and then pairs of a
user and an assistant turn. Edits lead there: keep a turn, give it the other role,
delete it, or insert an empty one. A table of least costs from every place and
state (what the turns so far end with) to the end tells which edits are part of a
cheapest repair. Among those, the one whose letters come first in ASCII is taken.

That choice is read out by prefix doubling: places are ranked by the first letter
of their audit, then by the first 2, 4, 8 ... letters, each time joining the ranks
of two halves through pointers that skip as many edits. All conversations of a
batch are ranked together, in as many rounds as the longest audit has binary
digits. Equal final ranks mean equal audits, so each audit is spelled once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RELABEL, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5  # costs; a turn that is kept although cut off adds the last one
BLANKS = " \t\n\v\f\r"

# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWING = np.array([USER, USER, ASSISTANT, USER])  # the state after the next user or assistant turn
NEVER = 1 << 40
KEPT = np.full((4, 4), -1)  # by initial (s, u, a, other) and state: the state after keeping the turn
KEPT[0, EMPTY] = SYSTEM
KEPT[1, [EMPTY, SYSTEM, ASSISTANT]] = USER
KEPT[2, USER] = ASSISTANT
LETTERS = np.frombuffer(b"\0DIKR", np.uint8)  # in ASCII order; the first ends an audit

REPAIRED = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
FIELDS = {"gaps": "long", "blank": "long", "duplicate": "long", "truncated": "long", "illegal": "long", "cost": "long", "audit": "string",
          "repaired": "array<struct<role:string,text:string>>"}


def _edit_costs(to_end: np.ndarray, initial: np.ndarray, bad: np.ndarray, cut_off: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Costs of deleting, keeping and relabelling turns in each state, given those from the next place to the end."""
    more = (CUT_OFF * cut_off + NEVER * bad)[:, None]
    target = KEPT[initial]
    keep = np.where(target >= 0, np.take_along_axis(to_end, np.maximum(target, 0), 1), NEVER) + more
    return to_end + DELETE, keep, to_end[:, FOLLOWING] + RELABEL + more


def _with_inserts(costs: np.ndarray) -> np.ndarray:
    once = np.minimum(costs, costs[:, FOLLOWING] + INSERT)
    return np.minimum(costs, once[:, FOLLOWING] + INSERT)


def least_costs(lengths: np.ndarray, initial: np.ndarray, bad: np.ndarray, cut_off: np.ndarray) -> np.ndarray:
    """Least cost from each place and state to the end; a conversation of n turns has n + 1 places."""
    turn_ends, place_ends = np.cumsum(lengths), np.cumsum(lengths + 1)
    costs = np.empty((len(initial) + len(lengths), 4), np.int64)
    costs[place_ends - 1] = _with_inserts(np.array([[0, NEVER, NEVER, 0]]))
    longest_first = np.argsort(-lengths, kind="stable")
    longer = np.searchsorted(-lengths[longest_first], -np.arange(1, lengths.max(initial=0) + 1), "right")
    for back, count in enumerate(longer, 1):
        which = longest_first[:count]
        turn, place = turn_ends[which] - back, place_ends[which] - 1 - back
        edits = _edit_costs(costs[place + 1], initial[turn], bad[turn], cut_off[turn])
        costs[place] = _with_inserts(np.minimum.reduce(edits))
    return costs


def least_edits(costs: np.ndarray, lengths: np.ndarray, initial: np.ndarray, bad: np.ndarray, cut_off: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place and state, flattened: the first letter's rank among the cheapest edits and where that edit leads."""
    places = np.arange(len(costs))
    last = np.zeros(len(costs), bool)
    last[np.cumsum(lengths + 1) - 1] = True
    at = places[~last]
    options = np.full((4, len(costs), 4), 2 * NEVER)  # in the order of LETTERS
    options[0][at], options[2][at], options[3][at] = _edit_costs(costs[at + 1], initial, bad, cut_off)
    options[1] = costs[:, FOLLOWING] + INSERT
    first = np.argmax(options == costs, axis=0) + 1
    first[np.ix_(last, [EMPTY, ASSISTANT])] = 0
    state = np.broadcast_to(np.arange(4), first.shape)
    kept = np.zeros((len(costs), 4), np.int64)
    kept[at] = KEPT[initial]
    after = np.choose(first, [state, state, FOLLOWING[state], kept, FOLLOWING[state]])
    moved = places[:, None] + ((first != 0) & (first != 2))
    return first.ravel(), (moved * 4 + after).ravel()


def audits(first: np.ndarray, leads_to: np.ndarray, starts: np.ndarray) -> list[str]:
    """The letters met from each start, by ranking all places on prefixes of doubled length."""
    rank, pointers, steps = first, [leads_to], (first != 0).astype(np.int64)
    while first[pointers[-1][starts]].any():
        skip = pointers[-1]
        rank = np.unique(rank * (rank.max() + 1) + rank[skip], return_inverse=True)[1]
        steps = steps + steps[skip]
        pointers.append(skip[skip])
    _, chosen, same = np.unique(rank[starts], return_index=True, return_inverse=True)
    lengths = steps[starts[chosen]]
    ends = np.cumsum(lengths)
    step = np.arange(lengths.sum()) - np.repeat(ends - lengths, lengths)
    place = np.repeat(starts[chosen], lengths)
    for bit, skip in enumerate(pointers):
        place = np.where(step >> bit & 1 == 1, skip[place], place)
    letters = LETTERS[first[place]].tobytes().decode()
    spelled = [letters[e - n:e] for e, n in zip(ends, lengths, strict=True)]
    return [spelled[k] for k in same]


def apply_audit(audit: str, roles: list[str], texts: list[str]) -> list[dict[str, str]]:
    """The turns that an audit leaves, with their new roles."""
    out, turn = [], 0
    for letter in audit:
        expected = "assistant" if out and out[-1]["role"][:1] == "u" else "user"
        if letter == "I":
            out.append({"role": expected, "text": ""})
            continue
        if letter != "D":
            out.append({"role": roles[turn] if letter == "K" else expected, "text": texts[turn]})
        turn += 1
    return out


def _faults(roles: list[str], texts: list[str]) -> list[int]:
    """The first fault of each turn: 0 none, 1 blank, 2 duplicate, 3 cut off."""
    seen, found = set(), []
    for role, text in zip(roles, texts, strict=True):
        end = text.rstrip(BLANKS)[-1:]
        found.append(1 if not end else 2 if (role, text) in seen else 0 if end in ".!?" else 3)
        seen.add((role, text))
    return found


def _whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no conversation is divided."""
    held, current = [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch.column(0).to_pylist()
        last = ids.index(ids[-1])
        if held and (last or ids[-1] != current):
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        elif last:
            yield pa.Table.from_batches([batch.slice(0, last)])
        held.append(batch.slice(last))
        current = ids[-1]
    if held:
        yield pa.Table.from_batches(held)


def _repair(table: pa.Table) -> pa.RecordBatch:
    ids, turns = table.column(0).to_pylist(), table.column(1).to_pylist()
    roles, texts = ([v or "" for v in table.column(k).to_pylist()] for k in (2, 3))
    starts = [k for k in range(len(ids)) if not k or ids[k] != ids[k - 1]]
    spans = list(zip(starts, [*starts[1:], len(ids)], strict=True))
    faults = np.array([f for a, b in spans for f in _faults(roles[a:b], texts[a:b])])
    initial = np.array(["sua".find(r[0]) if r else -1 for r in roles]) % 4  # 3 for any other
    lengths = np.array([b - a for a, b in spans])
    facts = lengths, initial, (faults == 1) | (faults == 2), faults == 3
    costs = least_costs(*facts)
    begin = np.cumsum(lengths + 1) - lengths - 1
    found = audits(*least_edits(costs, *facts), begin * 4 + EMPTY)
    pairs = initial[:-1] * 4 + initial[1:]
    illegal = np.append(~np.isin(pairs, (1, 6, 9)), False)  # all but su, ua, au
    rows = []
    for (a, b), place, audit in zip(spans, begin, found, strict=True):
        numbers = [t for t in turns[a:b] if t is not None]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        rows.append((ids[a], gaps, *(int((faults[a:b] == k).sum()) for k in (1, 2, 3)), int(illegal[a:b - 1].sum()), int(costs[place, EMPTY]), audit,
                     apply_audit(audit, roles[a:b], texts[a:b])))
    kinds = [table.schema.field(0).type, *[pa.int64()] * 6, pa.string(), REPAIRED]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], [table.schema.names[0], *FIELDS])


def repaired_conversations(turns: DataFrame, conversations: DataFrame | None = None, conversation: str = "conv_id") -> DataFrame:
    """Repair each conversation of ``turns`` (conversation, turn, role, text) at the least cost.

    Turns count in the order of ``turn`` (nulls first), then role and text. Returns
    one row per conversation: ``gaps`` (turn numbers missing between the first and
    last), turns by first fault (``blank``, ``duplicate`` of an earlier turn,
    ``truncated``: doesn't end with ``.!?``), ``illegal`` neighbours, ``cost``,
    ``audit`` (the edits: Keep, Relabel, Delete, Insert) and ``repaired`` (roles and
    texts). Blank and duplicate turns are always deleted. Null roles and texts are
    empty; a null id is a conversation too; other columns are ignored. Each id in
    ``conversations`` without any turn gives a row of zeros and empty values.

    Conversations are dealt to tasks by id and read in order; a task holds one batch
    of them at a time, or one longer conversation.
    """
    kind = turns.schema[conversation].dataType.simpleString()
    rows = turns.select(conversation, "turn", "role", "text").repartition(conversation).sortWithinPartitions(conversation, "turn", "role", "text")
    schema = ", ".join([f"`{conversation}` {kind}", *(f"{name} {t}" for name, t in FIELDS.items())])
    found = rows.mapInArrow(lambda batches: map(_repair, _whole(batches)), schema)
    if conversations is None:
        return found
    ids = conversations.select(F.col(conversation).alias("__id")).distinct()
    empty = {name: F.array().cast(t) if t.startswith("array") else F.lit("" if t == "string" else 0).cast(t) for name, t in FIELDS.items()}
    return ids.join(found, F.col("__id").eqNullSafe(F.col(conversation)), "left").select(
        F.col("__id").alias(conversation), *[F.coalesce(F.col(name), value).alias(name) for name, value in empty.items()])


def repair_digests(repaired: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """The same rows with a SHA-256 of the repaired ``role:text`` lines in place of the turns."""
    lines = F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    return repaired.select(conversation, *[c for c in FIELDS if c != "repaired"],
                           F.sha2(F.array_join(lines, "\n").cast("binary"), 256).alias("repaired_sha256"))
