"""Benchmark decontamination with suffix arrays over shards of the training text.

Every batch of documents is one shard: its words become numbers, a suffix array
over them is built by prefix doubling, and every suffix of every test item is
looked up in it by binary search. That gives each suffix's longest verbatim
match, and all places where a whole window of the item occurs.

Words that no test item uses can't take part in a match, so they only separate
the stretches that enter the suffix array; the result is the same as over all
words.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import materialized, ragged, spread, text_bytes

WINDOW_WORDS = 10
MAX_ITEM_BYTES = 32 << 20

OVERLAP_TYPE = (
    "struct<n_words:bigint,n_hit:bigint,item_ids:array<string>,hit_starts:array<int>,"
    "hit_ends:array<int>,longest_words:int,longest_start:int>"
)

_KEPT = b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
_TO_WORDS = bytes(c if c in _KEPT else 32 for c in bytes(range(256)).lower())


def words_of(text: bytes) -> list[bytes]:
    """Lower-case ASCII letters; words are runs of letters, digits and non-ASCII characters."""
    return text.translate(_TO_WORDS).split()


class TestItems:
    """Numbered words of the test items, with one entry for each suffix of each item."""

    __test__ = False

    def __init__(self, items: list[tuple[str, bytes]], window: int = WINDOW_WORDS):
        self.vocabulary: dict[bytes, int] = {}
        self.names: list[str] = []
        words, item, left = [], [], []
        for name, text in items:
            own = words_of(text)
            if not own:
                continue
            words += [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in own]
            item += [len(self.names)] * len(own)
            left += range(len(own), 0, -1)
            self.names.append(name)
        self.words = np.array(words, np.int64)
        self.item = np.array(item, np.int64)
        self.left = np.array(left, np.int64)
        sizes = np.bincount(self.item) if len(self.item) else np.zeros(0, np.int64)
        self.window = np.minimum(window, sizes)[self.item] if len(self.item) else self.left


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``words`` sorted by the next ``depth`` words or more (prefix doubling)."""
    rank, k = np.unique(words, return_inverse=True)[1].astype(np.int64), 1
    while True:
        order = np.argsort(rank, kind="stable")
        if k >= depth or len(words) < 2 or np.all(np.diff(rank[order])):
            return order
        after = np.zeros_like(rank)
        after[:-k] = rank[k:] + 1
        rank = np.unique(rank * (len(words) + 1) + after, return_inverse=True)[1]
        k *= 2


def narrowed(text, order, at, low, high, wanted, above):
    """First index in [low, high) of the suffix array whose word ``at`` is >= wanted (> if above)."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) >> 1
        found = text[order[np.minimum(middle, len(order) - 1)] + at]
        right = open_ & ((found <= wanted) if above else (found < wanted))
        low = np.where(right, middle + 1, low)
        high = np.where(open_ & ~right, middle, high)
    return low


def search(items: TestItems, text: np.ndarray, order: np.ndarray):
    """For every test suffix: its longest match, where that is, and where its window occurs.

    Returns (matched words, low, high of that match, low, high of the window).
    """
    n = len(items.words)
    length, low, high = np.zeros(n, np.int64), np.zeros(n, np.int64), np.full(n, len(order))
    window_low, window_high = np.zeros(n, np.int64), np.zeros(n, np.int64)
    text = np.concatenate((text, np.zeros(int(items.left.max(initial=0)) + 1, text.dtype)))
    active, at = np.arange(n), 0
    while len(active):
        wanted = items.words[active + at]
        a = narrowed(text, order, at, low[active], high[active], wanted, False)
        b = narrowed(text, order, at, a, high[active], wanted, True)
        found = a < b
        active, a, b, at = active[found], a[found], b[found], at + 1
        length[active], low[active], high[active] = at, a, b
        whole = items.window[active] == at
        window_low[active[whole]], window_high[active[whole]] = a[whole], b[whole]
        active = active[items.left[active] > at]
    return length, low, high, window_low, window_high


def overlap_of_shard(items: TestItems, texts, n_docs: int) -> dict[str, np.ndarray | list]:
    """Overlap of each document of one shard with the test items."""
    parts, n_words = [np.zeros(1, np.int32)], np.zeros(n_docs, np.int64)
    for k, text in enumerate(texts):
        own = words_of(text)
        n_words[k] = len(own)
        parts += [np.fromiter(map(items.vocabulary.get, own, repeat(0)), np.int32, len(own)), parts[0]]
    every = np.concatenate(parts)
    first_word = np.concatenate(([1], 1 + np.cumsum(n_words + 1)))
    breaks = np.flatnonzero(every == 0)
    runs = np.diff(breaks) - 1
    long = runs >= items.window.min(initial=WINDOW_WORDS)
    place = spread(breaks[:-1][long] + 1, runs[long] + 1)
    text = every[place].astype(np.int64)
    out = {"n_words": n_words, "items": [[] for _ in range(n_docs)], "longest": np.zeros(n_docs, np.int64),
           "longest_start": np.full(n_docs, -1), "starts": np.empty(0, np.int64), "ends": np.empty(0, np.int64)}
    if not len(text) or not len(items.words):
        return out
    order = suffix_array(text, int(items.left.max()))
    length, low, high, window_low, window_high = search(items, text, order)
    doc = np.searchsorted(first_word, place, side="right") - 1
    hits = np.flatnonzero(window_high > window_low)
    edges = np.zeros(len(every) + 1, np.int64)
    _, once = np.unique(window_low[hits] * (len(order) + 1) + window_high[hits], return_index=True)
    for s in hits[once]:
        at = place[order[window_low[s]:window_high[s]]]
        edges[at] += 1
        np.subtract.at(edges, at + items.window[s], 1)
    covered = np.concatenate(([0], (np.cumsum(edges) > 0).astype(np.int8), [0]))
    change = np.diff(covered)
    out["starts"], out["ends"] = np.flatnonzero(change > 0), np.flatnonzero(change < 0)
    for name in np.unique(items.item[hits]):
        own = hits[items.item[hits] == name]
        docs = np.unique(doc[order[spread(window_low[own], window_high[own] - window_low[own])]])
        for d in docs:
            out["items"][d].append(items.names[name])
    for s in hits[np.argsort(length[hits], kind="stable")]:
        at = order[low[s]:high[s]]
        out["longest"][doc[at]] = length[s]
        out["longest_start"][doc[at]] = place[at] - first_word[doc[at]]
    out["first_word"] = first_word
    return out


def with_overlap(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
                 item_text: str = "text", window: int = WINDOW_WORDS, into: str = "overlap") -> DataFrame:
    """Add a struct column saying which words of each document occur in test items.

    A test item's windows are its runs of ``window`` words; a shorter item is one
    window. Fields: ``n_words``, ``n_hit`` (words inside any occurrence of a
    window), ``item_ids`` (distinct, sorted), ``hit_starts`` and ``hit_ends``
    (word positions of the maximal hit stretches), ``longest_words`` and
    ``longest_start`` (the longest verbatim match that holds a whole window; 0
    and -1 if there is none).

    Null or empty texts, and items without words, match nothing. Test items are
    sent to the executors in blocks of at most ``MAX_ITEM_BYTES`` of text; more
    blocks take more passes.
    """
    items = items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("name"),
                         F.coalesce(F.col(item_text), F.lit("")).alias("text"))
    total = items.agg(F.sum(F.octet_length("text") + 32)).first()[0] or 0
    blocks = 1 + 2 * int(total) // MAX_ITEM_BYTES if total > MAX_ITEM_BYTES else 1
    before: Column = F.lit(None).cast(OVERLAP_TYPE)
    for block in range(blocks):
        part = items if blocks == 1 else items.where(F.pmod(F.xxhash64("name", "text"), F.lit(blocks)) == block)
        rows = [(r["name"], r["text"].encode()) for r in part.distinct().collect()]
        docs = docs.withColumn(into, _overlap_udf(docs.sparkSession, rows, window)(F.col(text), before))
        before = F.col(into)
        if block + 1 < blocks:
            docs = materialized(docs)
    return docs


def _overlap_udf(spark, rows: list[tuple[str, bytes]], window: int):
    sent = spark.sparkContext.broadcast(TestItems(rows, window))

    def overlap(texts: pa.Array, before: pa.Array) -> pa.Array:
        n = len(texts)
        found = overlap_of_shard(sent.value, text_bytes(texts), n)
        starts, ends, per_doc = found["starts"], found["ends"], np.zeros(n, np.int64)
        if len(starts):
            doc = np.searchsorted(found["first_word"], starts, side="right") - 1
            per_doc = np.bincount(doc, minlength=n)
            starts, ends = starts - found["first_word"][doc], ends - found["first_word"][doc]
        if before.null_count < n:
            starts, ends, per_doc = _merge_before(found, before, starts, ends, per_doc)
        hit = np.bincount(np.repeat(np.arange(n), per_doc), ends - starts, n).astype(np.int64)
        return pa.StructArray.from_arrays(
            [pa.array(found["n_words"]), pa.array(hit),
             pa.array([sorted(set(x)) for x in found["items"]], pa.list_(pa.string())),
             ragged(starts, per_doc, pa.int32()), ragged(ends, per_doc, pa.int32()),
             pa.array(found["longest"], pa.int32()), pa.array(found["longest_start"], pa.int32())],
            ["n_words", "n_hit", "item_ids", "hit_starts", "hit_ends", "longest_words", "longest_start"])

    return F.arrow_udf(overlap, OVERLAP_TYPE).asNondeterministic()


def _merge_before(found, before, starts, ends, per_doc):
    """Unite the hits of this block of test items with those of the blocks before it."""
    new_starts, new_ends, offset = [], [], np.concatenate(([0], np.cumsum(per_doc)))
    counts = np.zeros(len(per_doc), np.int64)
    for k, old in enumerate(before.to_pylist()):
        spans = sorted([*zip(old["hit_starts"], old["hit_ends"], strict=True),
                        *zip(starts[offset[k]:offset[k + 1]].tolist(), ends[offset[k]:offset[k + 1]].tolist(), strict=True)])
        united: list[list[int]] = []
        for a, b in spans:
            if united and a <= united[-1][1]:
                united[-1][1] = max(united[-1][1], b)
            else:
                united.append([a, b])
        counts[k] = len(united)
        new_starts += [a for a, _ in united]
        new_ends += [b for _, b in united]
        found["items"][k] += old["item_ids"]
        if old["longest_words"] > found["longest"][k]:
            found["longest"][k], found["longest_start"][k] = old["longest_words"], old["longest_start"]
    return np.array(new_starts, np.int64), np.array(new_ends, np.int64), counts


def without_overlap(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """The documents that hold no window of any test item, with their own columns."""
    marked = with_overlap(docs, items, text=text, into="__overlap")
    return marked.where(F.col("__overlap.n_hit") == 0).drop("__overlap")
