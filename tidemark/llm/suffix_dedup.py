"""Removing repeated byte strings with suffix arrays.

Every string of 200 bytes holds an anchor: the 16 bytes in it whose hash is
least. Equal strings have equal anchors, so neighbouring strings with one anchor
travel together, as a segment, to the task of that anchor, and only if the
anchor occurs more than once in the corpus. There the segments form shards. Each
shard's suffixes are sorted by Larsson-Sadakane refinement, and common prefixes
of neighbours found in text order after Kasai; segments of one anchor that fall
into several shards are merged by binary search.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.buckets import bucket_count, dealt, exchanged, mixed
from tidemark.llm.common import join_sized, materialized, ragged, spread, text_bytes, with_unique_ids

WINDOW_BYTES = 200
ANCHOR_BYTES = 16
SHARD_BYTES = 2 << 20
HELD_BYTES = 16 << 20
PIECE_BYTES = 1 << 19
PLACE_BITS = np.uint64(20)


def packed_words(data: np.ndarray) -> np.ndarray:
    """The 8 bytes from each position on as one big-endian number; zeros follow the end."""
    padded = np.concatenate((data, np.zeros(7, np.uint8)))
    return np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, 8)).view(">u8").ravel().astype(np.uint64)


def segments(text: bytes, window: int = WINDOW_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, first window and number of windows of each segment of a text."""
    anchors, firsts, counts = [], [], []
    for begin in range(0, len(text) - window + 1, PIECE_BYTES):
        data = np.frombuffer(text, np.uint8, min(PIECE_BYTES + window - 1, len(text) - begin), begin)
        words = packed_words(data)
        grams = mixed(words[:-ANCHOR_BYTES + 1] + mixed(words[8:][:len(words) - ANCHOR_BYTES + 1]))
        least = (grams >> PLACE_BITS << PLACE_BITS) | np.arange(len(grams), dtype=np.uint64)
        span, width = 1, window - ANCHOR_BYTES + 1
        while span * 2 <= width:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        if width > span:
            least = np.minimum(least[:span - width], least[width - span:])
        starts = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
        place = (least[starts] & np.uint64((1 << int(PLACE_BITS)) - 1)).astype(np.int64)
        anchors.append(grams[place])
        firsts.append(starts + begin)
        counts.append(np.diff(np.append(starts, len(least))))
    if not anchors:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate(anchors), np.concatenate(firsts), np.concatenate(counts)


def sorted_suffixes(words: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in the order of their bytes (Larsson-Sadakane).

    Starts from the first 8 bytes; each step sorts only the groups that are still
    tied, by the rank of the suffix as many bytes on, and so doubles the depth.
    """
    order = np.argsort(words).astype(np.int32)
    ordered = words[order]
    fresh = np.concatenate(([True], ordered[1:] != ordered[:-1]))
    del ordered
    rank = np.zeros(len(words) + 1, np.int32)
    rank[order] = np.flatnonzero(fresh).astype(np.int32)[np.cumsum(fresh, dtype=np.int32) - 1] + 1
    tied = np.flatnonzero(~(fresh & np.append(fresh[1:], True))).astype(np.int32)
    known = 8
    while len(tied):
        suffixes = order[tied]
        key = rank[suffixes].astype(np.int64) << 32
        key |= rank[np.minimum(suffixes + known, len(words))]
        by = np.argsort(key)
        key, suffixes = key[by], suffixes[by]
        del by
        order[tied] = suffixes
        fresh = np.concatenate(([True], key[1:] != key[:-1]))
        rank[suffixes] = tied[np.flatnonzero(fresh)][np.cumsum(fresh, dtype=np.int32) - 1] + 1
        tied = tied[~(fresh & np.append(fresh[1:], True))]
        known *= 2
    return order


def shared_bytes(words: np.ndarray, a: np.ndarray, b: np.ndarray, known: np.ndarray, depth: int) -> np.ndarray:
    """Length, up to ``depth``, of the common prefix of suffixes a and b, of which ``known`` bytes are known."""
    length, active = known.copy(), np.arange(len(a))
    while len(active):
        at = length[active]
        differ = words[a[active] + at] ^ words[b[active] + at]
        equal = np.where(differ == 0, 8, 0)
        for bits in range(8, 64, 8):
            equal += (differ != 0) & (differ < np.uint64(1 << bits))
        length[active] = np.minimum(at + equal, depth)
        active = active[(equal == 8) & (at + 8 < depth)]
    return length


def common_prefixes(words: np.ndarray, order: np.ndarray, starts: np.ndarray, counts: np.ndarray, depth: int) -> np.ndarray:
    """Common prefix of each suffix in ``order`` with the one before it (Kasai).

    Walks all segments side by side: a suffix shares at most one byte less with
    its neighbour than the suffix one byte earlier did, provided that the earlier
    neighbour's next suffix is in ``order`` as well.
    """
    before, listed = np.full(len(words), -1, np.int32), np.zeros(len(words) + 1, bool)
    before[order[1:]], listed[order] = order[:-1], True
    length, known = np.zeros(len(words), np.int32), np.zeros(len(starts), np.int64)
    for step in range(int(counts.max(initial=0))):
        lane = np.flatnonzero(counts > step)
        at = starts[lane] + step
        lane, at = lane[before[at] >= 0], at[before[at] >= 0]
        length[at] = shared_bytes(words, at, before[at], np.maximum(known[lane] - 1, 0), depth)
        known[:] = 0
        known[lane] = np.where(listed[before[at] + 1], length[at], 0)
    return length[order]


class Shard:
    """Suffix array over the windows of some segments."""

    def __init__(self, texts: list[bytes], window: int):
        sizes = np.array([len(t) for t in texts])
        self.starts, self.counts = np.cumsum(sizes) - sizes, sizes - window + 1
        self.words = np.concatenate((packed_words(np.frombuffer(b"".join(texts), np.uint8)), np.zeros(window + 8, np.uint64)))
        self.window = window
        words = self.words[:sizes.sum()]
        valid = np.zeros(len(words), bool)
        valid[spread(self.starts, self.counts)] = True
        order = sorted_suffixes(words)
        self.order = order[valid[order]]
        same = common_prefixes(self.words, self.order, self.starts, self.counts, window) >= window
        self.repeated = np.zeros(len(words), bool)
        self.repeated[self.order[same]] = True
        self.repeated[self.order[:-1][same[1:]]] = True

    def merge(self, other: Shard, till: int) -> None:
        """Mark windows that occur both here and in the first ``till`` segments of ``other``."""
        wanted = spread(other.starts[:till], other.counts[:till])
        low, high = np.zeros(len(wanted), np.int64), np.full(len(wanted), len(self.order))
        both = np.concatenate((self.words, other.words))
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) >> 1
            a, b = self.order[middle], wanted[open_] + len(self.words)
            shared = shared_bytes(both, a, b, np.zeros(len(a), np.int64), self.window)
            at = np.minimum(shared, self.window - 1)
            less = (shared < self.window) & (both[a + at] < both[b + at])
            low[open_[less]] = middle[less] + 1
            high[open_[~less]] = middle[~less]
        inside = np.flatnonzero(low < len(self.order))
        a, b = self.order[low[inside]], wanted[inside]
        equal = shared_bytes(both, a, b + len(self.words), np.zeros(len(a), np.int64), self.window) >= self.window
        other.repeated[b[equal]] = True
        self.repeated[a[equal]] = True


def repeated_windows(anchors: np.ndarray, texts: list[bytes], window: int = WINDOW_BYTES, shard_bytes: int = SHARD_BYTES) -> list[np.ndarray]:
    """For distinct segments sorted by anchor: which windows of each also occur in another place."""
    if not texts:
        return []
    sizes = np.cumsum([len(t) for t in texts])
    cuts = np.searchsorted(sizes, np.arange(shard_bytes, sizes[-1] + shard_bytes, shard_bytes), side="left") + 1
    cuts = np.unique(np.concatenate(([0], np.minimum(cuts, len(texts)))))
    shards: list[tuple[int, Shard]] = []
    out = []
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        shards = [(last, earlier) for last, earlier in shards if last == anchors[a]]
        shard = None  # the last one's memory is free before the next is built, unless they share an anchor
        shard = Shard(texts[a:b], window)
        till = np.searchsorted(anchors[a:b], anchors[a], side="right")
        for _, earlier in shards:
            earlier.merge(shard, till)
        shards.append((anchors[b - 1], shard))
        out += [shard.repeated[s:s + n] for s, n in zip(shard.starts, shard.counts, strict=True)]
    return out


def _repeated_anchors(docs: DataFrame, window: int) -> DataFrame:
    """(id, segments): numbers of each document's segments whose anchor occurs elsewhere too."""
    buckets = bucket_count(docs)

    def emit(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        anchors, owners, numbers = [np.empty(0, np.uint64)], [], []
        for doc, text in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1)), strict=True):
            found = segments(text, window)[0]
            anchors.append(found)
            owners.append((doc, len(found)))
            numbers.append(np.arange(len(found), dtype=np.int32))
        owners = np.array(owners, np.int64).reshape(-1, 2)
        anchors, owners, numbers = np.concatenate(anchors), np.repeat(owners[:, 0], owners[:, 1]), np.concatenate([np.empty(0, np.int32), *numbers])
        order = np.argsort(anchors, kind="stable")
        anchors, owners, numbers = anchors[order], owners[order], numbers[order]
        fresh = np.concatenate(([True], anchors[1:] != anchors[:-1]))[:len(anchors)]
        again = ~(fresh & np.append(fresh[1:], True))[:len(anchors)]
        return dealt([(anchors[fresh], [anchors[fresh], owners[fresh], numbers[fresh]]),
                      (owners[again], [owners[again], numbers[again]])], buckets)

    def receive(anchors, owners, numbers, known_owners, known_numbers) -> pa.Table:
        order = np.argsort(anchors, kind="stable")
        anchors, owners, numbers = anchors[order], owners[order], numbers[order]
        fresh = np.concatenate(([True], anchors[1:] != anchors[:-1]))[:len(anchors)]
        again = ~(fresh & np.append(fresh[1:], True))[:len(anchors)]
        owners, numbers = np.concatenate((owners[again], known_owners)), np.concatenate((numbers[again], known_numbers))
        order = np.argsort(owners, kind="stable")
        ids, counts = np.unique(owners, return_counts=True)
        return pa.table({"id": ids, "segments": ragged(numbers[order], counts, pa.int32())})

    found = exchanged(docs, emit, ["u8", "i8", "i4", "i8", "i4"], receive, "id long, segments array<int>")
    return found.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("segments"))).alias("segments"))


def segment_batches(batches: Iterator[pa.RecordBatch], buckets: int, window: int = WINDOW_BYTES,
                    held_bytes: int = HELD_BYTES) -> Iterator[pa.RecordBatch]:
    """Distinct texts of the chosen segments of (id, text, segments), with the places where they occur.

    They are sent on whenever ``held_bytes`` are held, however long the batches and texts are.
    """
    def packed() -> pa.RecordBatch:
        anchors = np.array([p[0] for p in places.values()], np.int64)
        return pa.RecordBatch.from_arrays(
            [pa.array((mixed(anchors.view(np.uint64)) % np.uint64(buckets)).astype(np.int32)), pa.array(anchors),
             pa.array(places.keys(), pa.binary()), pa.array([p[1:].tobytes() for p in places.values()], pa.binary())],
            ["bucket", "anchor", "segment", "places"])

    places: dict[bytes, array] = {}
    held = 0
    for batch in batches:
        for doc, text, chosen in zip(batch.column(0), text_bytes(batch.column(1)), batch.column(2), strict=True):
            doc, chosen = doc.as_py(), chosen.values.to_numpy()
            anchors, firsts, counts = (values[chosen] for values in segments(text, window))
            for anchor, first, count in zip(anchors.view(np.int64).tolist(), firsts.tolist(), counts.tolist(), strict=True):
                segment = text[first:first + count + window - 1]
                if segment not in places:
                    places[segment] = array("q", (anchor,))
                    held += len(segment)
                places[segment].extend((doc, first))
                held += 16
                if held >= held_bytes:
                    yield packed()
                    places, held = {}, 0
    if places:
        yield packed()


def repeated_spans(docs: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """(id, starts, ends): byte spans of each text covered by repeated strings of ``window`` bytes.

    ``docs`` has unique long ids in ``id`` and ``text``; texts without such spans
    have no row. Spans of one text may overlap. Copies of a whole segment travel
    once with their places; a segment whose anchor has no other text can match
    nothing else, so it enters no shard.
    """
    docs = docs.select("id", "text")
    chosen = materialized(_repeated_anchors(docs, window))
    buckets = bucket_count(docs)
    rows = join_sized(docs, chosen, ["id"], "inner", 256).mapInArrow(
        lambda batches: segment_batches(batches, buckets, window), "bucket int, anchor long, segment binary, places binary")

    def receive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places: dict[tuple[int, bytes], list[bytes]] = {}
        for batch in batches:
            for anchor, segment, where in zip(*(batch.column(c).to_pylist() for c in ("anchor", "segment", "places")), strict=True):
                places.setdefault((anchor, segment), []).append(where)
        keys = sorted(places, key=lambda k: k[0])
        anchors = np.array([k[0] for k in keys])
        shared = np.flatnonzero(np.isin(anchors, anchors[1:][anchors[1:] == anchors[:-1]]))
        flags = [np.zeros(len(k[1]) - window + 1, bool) for k in keys]
        for k, flag in zip(shared, repeated_windows(anchors[shared], [keys[k][1] for k in shared], window), strict=True):
            flags[k] = flag
        ids, starts, ends = [], [], []
        for key, flag in zip(keys, flags, strict=True):
            where = np.frombuffer(b"".join(places[key]), np.int64).reshape(-1, 2)
            edges = np.diff(np.concatenate(([0], flag.astype(np.int8), [0])))
            first, last = np.flatnonzero(edges > 0), np.flatnonzero(edges < 0)
            if len(where) > 1:
                first, last = np.array([0]), np.array([len(flag)])
            ids.append(np.repeat(where[:, 0], len(first)))
            starts.append((where[:, 1:] + first).ravel())
            ends.append((where[:, 1:] + last + window - 1).ravel())
        ids, starts, ends = np.concatenate(ids), np.concatenate(starts), np.concatenate(ends)
        order = np.argsort(ids, kind="stable")
        ids, counts = np.unique(ids, return_counts=True)
        yield pa.RecordBatch.from_pydict({"id": ids, "starts": ragged(starts[order], counts, pa.int32()), "ends": ragged(ends[order], counts, pa.int32())})

    spans = rows.groupBy("bucket").applyInArrow(receive, "id long, starts array<int>, ends array<int>")
    return spans.groupBy("id").agg(*(F.flatten(F.collect_list(c)).alias(c) for c in ("starts", "ends")))


def with_repeats_removed(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                         window: int = WINDOW_BYTES, into: str = "repeats", as_text: bool = False) -> DataFrame:
    """Add a struct column: ``n_removed``, ``n_spans`` and what is ``kept`` of each text.

    ``kept`` holds bytes, or with ``as_text`` a string without the characters that
    a removed span cut in two.

    Removes every byte covered by a string of ``window`` bytes that also starts
    anywhere else, in the same text too; all are judged on the texts as given.
    Short texts lose nothing, a null text leaves empty bytes, and rows that repeat
    an id or a whole row are documents of their own.
    """
    @F.arrow_udf(f"struct<n_removed:bigint,n_spans:bigint,kept:{'string' if as_text else 'binary'}>")
    def kept(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        removed, spans, left = [], [], []
        for own, start, end in zip(text_bytes(texts), starts, ends, strict=True):
            count = runs = 0
            if start.is_valid and len(start.values):
                edges = np.zeros(len(own) + 1, np.int64)
                np.add.at(edges, start.values.to_numpy(), 1)
                np.subtract.at(edges, end.values.to_numpy(), 1)
                gone = np.cumsum(edges[:-1]) > 0
                count, runs = int(gone.sum()), int((gone[1:] > gone[:-1]).sum() + gone[0])
                own = np.frombuffer(own, np.uint8)[~gone].tobytes()
            removed.append(count)
            spans.append(runs)
            left.append(own.decode(errors="ignore") if as_text else own)
        return pa.StructArray.from_arrays([pa.array(removed, pa.int64()), pa.array(spans, pa.int64()),
                                           pa.array(left, pa.string() if as_text else pa.binary())],
                                          ["n_removed", "n_spans", "kept"])

    keyed, _ = with_unique_ids(docs, id_column, "__id")
    spans = repeated_spans(keyed.select(F.col("__id").alias("id"), F.col(text).alias("text")), window)
    spans = materialized(spans.select(F.col("id").alias("__id"), F.col("starts").alias("__starts"), F.col("ends").alias("__ends")))
    joined = join_sized(keyed, spans, ["__id"], "left", 256)
    return joined.withColumn(into, kept.asNondeterministic()(text, "__starts", "__ends")).drop("__id", "__starts", "__ends")
