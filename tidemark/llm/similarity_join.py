"""Exact Jaccard similarity join of documents on word shingles, by partitioned sets.

Documents are compared in size bands. In a band, hashing splits the universe of
shingles into segments, more than two similar sets can differ in, so that two
similar documents agree on a whole segment that isn't empty. Each document
indexes its segments as keys. One whose hash leaves too many segments empty for
that argument also indexes its segments with one shingle left out, which covers
segments that differ in one place. The number of segments is the one with the
least expected number of keys.

Documents that share a key are candidates; their whole sets are compared.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.buckets import bucket_count, dealt, exchanged, mixed
from tidemark.llm.common import join_sized, materialized, ragged, text_bytes, with_unique_ids
from tidemark.llm.components import components

SHINGLE_WORDS = 5
PERCENT = 80
BAND_RATIO = 1.5
SKETCH_WORDS = 16


class WordHashes(dict):
    """64-bit hash of each word, remembered while the table stays small."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 1_000_000:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


_HASHES = WordHashes()


def shingles(text: bytes, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of the text's word runs; a shorter text is one run."""
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))
    runs = max(1, len(words) - width + 1)
    total = np.full(runs, len(words) if len(words) < width else width, np.uint64)
    for k in range(min(width, len(words))):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[k:k + runs]
        total ^= total >> np.uint64(29)
    return np.unique(mixed(total))


@lru_cache(100_000)
def most_different(size: int, percent: int, largest: int | None = None) -> int:
    """Most elements in which a set of ``size`` and a similar one, of up to ``largest``, can differ."""
    largest = min(size * 100 // percent, largest or size * 2)
    most = 0
    for other in range(max(largest - 3, -(-size * percent // 100)), largest + 1):
        shared = -(-percent * (size + other) // (100 + percent))
        if shared <= min(size, other):
            most = max(most, size + other - 2 * shared)
    return most


def band(size: int) -> int:
    """Number of the size band that holds ``size``."""
    return int(math.log(size) / math.log(BAND_RATIO) + 1e-9)


def largest_of(number: int) -> int:
    """Largest size in a band."""
    return max(1, math.ceil(BAND_RATIO ** (number + 1) - 1e-6) - 1)


@lru_cache(1000)
def segments_of(number: int, percent: int) -> int:
    """Segments of a band with the least expected keys for its largest sets.

    Each segment costs a key; too many empty ones cost a key per shingle.
    """
    top = largest_of(number)
    need = most_different(top, percent) + 1

    def cost(m: int) -> float:
        empty = m * math.exp(-top / m)
        term, below = math.exp(-empty), 0.0
        for k in range(m - need + 1):
            below += term
            term *= empty / (k + 1)
        return m + max(0.0, 1 - below) * top

    return min(range(need, need + need // 4 + 12), key=cost)


def keys_of(members: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Keys under which a set is indexed; two similar sets share at least one.

    Two sets meet in the band of the smaller one, so a set is indexed in its own
    band and in those of the smaller sets that it can be similar to.
    """
    size, out = len(members), []
    token = mixed(members + np.uint64(0x632BE59BD9B4E019))
    for number in range(band(-(-size * percent // 100)), band(size) + 1):
        m = segments_of(number, percent)
        need = most_different(size, percent, None if number == band(size) else largest_of(number)) + 1
        segment = (members >> np.uint64(24)) % np.uint64(m)
        order = np.argsort(segment, kind="stable")
        segment = segment[order]
        starts = np.flatnonzero(np.concatenate(([True], segment[1:] != segment[:-1])))
        counts = np.diff(np.append(starts, size))
        salt = segment[starts] * np.uint64(0xD6E8FEB86659FD93) + np.uint64((number * 2 + 1) << 40)
        sums = np.add.reduceat(token[order], starts) + salt
        out.append(mixed(sums))
        if len(starts) < need:
            out.append(mixed(np.repeat(sums, counts) - token[order])[np.repeat(counts > 1, counts)])
            if len(starts) + (counts > 1).sum() < need:
                out.append(mixed(token + np.uint64(number)))
    return np.concatenate(out)


DOCUMENT, PAIR, MEMBER = 0, 1, 2


def _emit(percent: int, buckets: int):
    """Each batch's documents (id, size, least id with the same set) and the keys of its distinct sets."""
    def emit(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        first: dict[bytes, int] = {}
        docs, sketches, keys, owners = [], [], [np.empty(0, np.uint64)], []
        for doc, text in sorted(zip(batch.column(0).to_pylist(), text_bytes(batch.column(1)), strict=True)):
            own = shingles(text)
            same = first.setdefault(xxhash.xxh128_digest(own.tobytes()), doc) if len(own) else doc
            sketches.append(sketch(own))
            docs.extend([(doc, len(own), same)] * (len(sketches[-1]) // SKETCH_WORDS))
            if len(own) and same == doc:
                keys.append(keys_of(own, percent))
                owners.append((doc, len(keys[-1])))
        docs, owners = np.array(docs, np.int64).reshape(-1, 3), np.array(owners, np.int64).reshape(-1, 2)
        keys, sketches = np.concatenate(keys), np.concatenate(sketches).reshape(-1, SKETCH_WORDS)
        return dealt([(docs[:, 0], [docs, sketches]),
                      (keys, [keys.astype(np.uint32), np.repeat(owners[:, 0], owners[:, 1])])], buckets)
    return emit


def _collide(docs, sketches, key, owner) -> pa.Table:
    """Documents, put together from a row for each block of their sketch; of each shared key, the pairs with its least document and, beyond two, its members.

    Members are listed once for all keys that the same documents share.
    Only 32 bits of a key travel. Keys that agree in them by chance add candidates,
    which the comparison of whole sets turns down.
    """
    docs = docs.reshape(-1, 3)
    first = np.flatnonzero(np.concatenate(([True], docs[1:, 0] != docs[:-1, 0]))[:len(docs)])
    widths = np.diff(np.append(first, len(docs))) * SKETCH_WORDS
    docs = docs[first]
    order = np.lexsort((owner, key))
    key, owner = key[order], owner[order]
    starts = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1]))[:len(key)])
    counts = np.diff(np.append(starts, len(key)))
    least, counts = np.repeat(owner[starts], counts), np.repeat(counts, counts)
    pairs = np.unique(np.stack([least, owner], 1)[(counts > 1) & (least != owner)], axis=0)
    together = np.add.reduceat(mixed(owner), starts) if len(starts) else starts
    members = np.stack([owner, np.repeat(together.view(np.int64), np.diff(np.append(starts, len(key))))], 1)[counts > 2]
    members = np.unique(members, axis=0)
    rows = [(DOCUMENT, docs[:, 0], docs[:, 2], docs[:, 1]), (PAIR, pairs[:, 0], pairs[:, 1], pairs[:, 0]),
            (MEMBER, members[:, 0], members[:, 1], members[:, 0])]
    no_sketch = np.zeros(len(pairs) + len(members), np.int64)
    return pa.table({"kind": np.concatenate([np.full(len(a), k, np.int8) for k, a, _, _ in rows]),
                     "a": np.concatenate([r[1] for r in rows]), "b": np.concatenate([r[2] for r in rows]),
                     "n": np.concatenate([r[3] for r in rows]),
                     "sketch": ragged(sketches, np.concatenate((widths, no_sketch)), pa.int64())})


def sketch(members: np.ndarray) -> np.ndarray:
    """For each of some hash values, whether an odd number of members has it.

    Two sketches differ in no more places than the sets do. They have at least two
    places a member, or those of long texts would all look alike. Their lengths
    are powers of two of ``SKETCH_WORDS``, so the exclusive or of a long one's
    parts is the sketch that the set would have at the length of a short one.
    """
    width = SKETCH_WORDS * 64
    width <<= (max(0, 2 * len(members) - 1) // width).bit_length()
    odd = np.bincount((members % np.uint64(width)).astype(np.int64), minlength=width) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _may_be_similar(pairs: DataFrame, facts: DataFrame, percent: int) -> DataFrame:
    """Leave out pairs whose sizes or sketches show that they differ too much."""
    for side in "ab":
        pairs = pairs.join(facts.select(F.col("id").alias(side), F.col("size").alias(f"size_{side}"),
                                        F.col("sketch").alias(f"sketch_{side}")), side)
    longer = F.when(F.size("sketch_a") >= F.size("sketch_b"), F.col("sketch_a")).otherwise(F.col("sketch_b"))
    shorter = F.when(F.size("sketch_a") >= F.size("sketch_b"), F.col("sketch_b")).otherwise(F.col("sketch_a"))
    words = F.size(shorter)
    differing = F.aggregate(F.sequence(F.lit(1), F.size(longer), words), shorter, lambda found, start: F.zip_with(
        found, F.slice(longer, start, words), lambda x, y: x.bitwiseXOR(y)))
    apart = F.aggregate(differing, F.lit(0), lambda total, word: total + F.bit_count(word))
    sizes = F.col("size_a") + F.col("size_b")
    return pairs.where((F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * percent)
                       & (apart * (100 + percent) <= sizes * (100 - percent))).select("a", "b")


def _similar(docs: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose whole sets are similar."""
    @F.arrow_udf("array<bigint>")
    def members(texts: pa.Array) -> pa.Array:
        sets = [shingles(t) for t in text_bytes(texts)]
        return ragged(np.concatenate([*sets, np.empty(0, np.uint64)]).view(np.int64), np.array([len(s) for s in sets], np.int64), pa.int64())

    wanted = materialized(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    sets = join_sized(docs, wanted, ["id"], "left_semi", 16).select("id", members.asNondeterministic()("text").alias("members"))
    left = sets.select(F.col("id").alias("a"), F.col("members").alias("left"))
    right = sets.select(F.col("id").alias("b"), F.col("members").alias("right"))
    shared = F.size(F.array_intersect("left", "right"))
    return materialized(pairs.join(left, "a").join(right, "b")
                        .where(shared * (100 + percent) >= (F.size("left") + F.size("right")) * percent).select("a", "b"))


def _apart(rows: DataFrame, placed: DataFrame, column: str, into: str) -> DataFrame:
    """Add the component, so far, of the document in ``column``."""
    placed = placed.select(F.col("node").alias(column), F.col("component").alias(into))
    return rows.join(placed, column, "left").withColumn(into, F.coalesce(into, column))


def _missing_pairs(members: DataFrame, placed: DataFrame, facts: DataFrame, percent: int) -> DataFrame:
    """Pairs under one key that lie in different components so far and may be similar by their sketches."""
    members = _apart(members, placed, "id", "component")
    split = members.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
    members = members.join(split.select("key"), "key", "left_semi")

    def within(table: pa.Table) -> pa.Table:
        table = table.sort_by([("key", "ascending"), ("size", "ascending")])
        keys, ids, parts, sizes = (table.column(c).to_numpy() for c in ("key", "id", "component", "size"))
        sketches = table.column("sketch").combine_chunks()
        bits, widths = sketches.flatten().to_numpy().view(np.uint64), sketches.value_lengths().to_numpy().astype(np.int64)
        starts = np.cumsum(widths) - widths
        ends = np.searchsorted(keys, keys, side="right")
        found = [np.empty((0, 2), np.int64)]
        for k, end in enumerate(ends):
            end = k + 1 + np.searchsorted(sizes[k + 1:end], sizes[k] * 100 // percent, side="right")
            other = np.flatnonzero(parts[k + 1:end] != parts[k]) + k + 1
            if not len(other):
                continue
            own = bits[starts[k]:starts[k] + widths[k]]
            for width in np.unique(widths[other]):
                those = other[widths[other] == width]
                theirs = bits[starts[those, None] + np.arange(width)].reshape(len(those), -1, len(own))
                apart = np.bitwise_count(np.bitwise_xor.reduce(theirs, axis=1) ^ own).sum(1, dtype=np.int64)
                near = ids[those[apart * (100 + percent) <= (100 - percent) * (sizes[those] + sizes[k])]]
                found.append(np.stack([np.minimum(near, ids[k]), np.maximum(near, ids[k])], 1))
        found = np.unique(np.concatenate(found), axis=0)
        return pa.table({"a": found[:, 0], "b": found[:, 1]})

    bucket = F.pmod("key", F.lit(4 * bucket_count(members))).alias("bucket")
    return members.join(facts, "id").groupBy(bucket).applyInArrow(within, "a long, b long")


def similar_documents(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``percent`` / 100.

    Each document is first compared with the least one under its keys. Only pairs
    that this leaves in different groups are compared after that, so a large group
    of copies takes about one comparison a document.

    ``docs`` has unique long ids in ``id`` and ``text``. Returns (id, n_shingles,
    component_id): the number of distinct shingles of five words and the least id
    reachable by links. A text of fewer words is one shingle. Null and empty
    texts have none and link with nothing.
    """
    docs = docs.select("id", "text")
    buckets = bucket_count(docs)
    found = materialized(exchanged(docs, _emit(percent, buckets), ["i8", "i8", "u4", "i8"], _collide,
                                   "kind byte, a long, b long, n long, sketch array<long>"))
    facts = found.where(F.col("kind") == DOCUMENT).select(F.col("a").alias("id"), F.col("n").alias("size"), "sketch")
    links = found.where((F.col("kind") == DOCUMENT) & (F.col("a") != F.col("b"))).select("a", "b")
    pairs = materialized(_may_be_similar(found.where(F.col("kind") == PAIR).select("a", "b").distinct(), facts, percent))
    links = links.unionByName(_similar(docs, materialized(pairs.groupBy("b").agg(F.min("a").alias("a"))), percent))
    placed = components(links)
    members = found.where(F.col("kind") == MEMBER).select(F.col("a").alias("id"), F.col("b").alias("key")).distinct()
    rest = _apart(_apart(pairs, placed, "a", "x"), placed, "b", "y").where("x <> y").select("a", "b")
    rest = materialized(rest.unionByName(_missing_pairs(members, placed, facts, percent)).distinct())
    if not rest.isEmpty():
        placed = components(links.unionByName(_similar(docs, rest, percent)))
    return facts.join(placed, F.col("id") == F.col("node"), "left").select(
        "id", F.col("size").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))


def one_of_each_group(docs: DataFrame, id_column: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """Keep the document with the least id of each group of similar ones, with its own columns.

    Documents without words stay. Of rows that repeat an id or have none, any one of a group may stay.
    """
    keyed, _ = with_unique_ids(docs, id_column, "__id")
    groups = similar_documents(keyed.select(F.col("__id").alias("id"), F.col(text).alias("text")), percent)
    others = materialized(groups.where("id <> component_id").select(F.col("id").alias("__id")))
    return join_sized(keyed, others, ["__id"], "left_anti", 16).drop("__id")
