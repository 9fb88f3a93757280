"""Conversation repair against a search through all edit sequences."""

from __future__ import annotations

import heapq
import random
import re

from tidemark.llm.turn_repair import repair_digests, repaired_conversations

SCHEMA = "conv_id long, turn long, role string, text string"


def plain(turns):
    """Cheapest repair, least audit first: all edit sequences in order of cost and letters, for one conversation."""
    rows = [(r or "", t or "") for _, _, r, t in sorted(turns, key=lambda r: (r[1] is not None, r[1] or 0, r[2] is not None, r[2] or "", r[3] is not None, r[3] or ""))]
    faults, seen = [], set()
    for role, text in rows:
        faults.append("blank" if not re.search(r"[^ \t-\r]", text) else "duplicate" if (role, text) in seen
                      else "truncated" if text.rstrip(" \t\n\v\f\r")[-1] not in ".!?" else "")
        seen.add((role, text))
    queue = [(0, "", 0, ())]
    while queue:
        cost, audit, at, out = heapq.heappop(queue)
        initials = "".join(r[:1] or "-" for r, _ in out)
        if not re.fullmatch("(s?(ua)*u?)", initials):
            continue
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            break
        if at < len(rows):
            (role, text), fault = rows[at], faults[at]
            heapq.heappush(queue, (cost + 2, audit + "D", at + 1, out))
            if fault not in ("blank", "duplicate"):
                more = 5 * (fault == "truncated")
                heapq.heappush(queue, (cost + more, audit + "K", at + 1, (*out, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(queue, (cost + more + 1, audit + "R", at + 1, (*out, (new, text))))
        for new in ("user", "assistant"):
            heapq.heappush(queue, (cost + 5, audit + "I", at, (*out, (new, ""))))
    numbers = [t for _, t, _, _ in turns if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum((a[0][:1] + b[0][:1]) not in ("su", "ua", "au") for a, b in zip(rows, rows[1:], strict=False))
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, list(out))


def test_same_as_searching_all_repairs(spark):
    draw = random.Random(5)
    rows = []
    for conv in range(250):  # made-up chats with every kind of damage
        for turn in range(draw.randint(1, 7)):
            if draw.random() < 0.9:
                role = draw.choice(["user", "assistant", "user", "assistant", "system", None, "tool"])
                rows.append((conv, draw.choice([turn, turn, turn, None, turn + 2]), role, draw.choice(["Hi.", "Yes!", "So?", "and", "", " \t", None, "Ok. "])))
    found = {r.conv_id: tuple(r)[1:] for r in repaired_conversations(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
    for conv in {r[0] for r in rows}:
        want = plain([r for r in rows if r[0] == conv])
        got = found[conv]
        assert (*got[:-1], [tuple(t) for t in got[-1]]) == want, [r for r in rows if r[0] == conv]


def test_missing_and_long_conversations(spark):
    """An id without turns, a null id, repeated rows, no rows at all, extra columns, and a chat of 30,001 turns."""
    long = [(2, k, ("user", "assistant")[k % 2], f"{k}.") for k in range(30_001)]
    rows = [*long, (None, 0, "user", "Hi."), (None, 1, "assistant", "Yes."), (3, 1, "user", "Twice."), (3, 1, "user", "Twice.")]
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS audit", "2 AS repaired")
    ids = spark.createDataFrame([(1,), (2,), (2,), (None,), (3,)], "conv_id long")
    found = {r.conv_id: r for r in repair_digests(repaired_conversations(turns, ids)).collect()}
    assert len(found) == 4
    nothing = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    assert tuple(found[1]) == (1, 0, 0, 0, 0, 0, 0, "", nothing)
    assert found[2].cost == 2 and len(found[2].audit) == 30_001
    assert found[2].audit.count("D") == 1 and (found[None].cost, found[None].audit) == (0, "KK")
    assert (found[3].duplicate, found[3].audit, found[3].repaired_sha256) == (1, "DD", nothing)
    assert repaired_conversations(turns.limit(0)).collect() == []
