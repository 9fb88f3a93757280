"""Removing sentences that belong to runs of sentences seen before.

Every run of three consecutive sentences is hashed, however short they are, and every
run of two that has enough words to tell. Runs are matched over the whole corpus. Only a run's first occurrence, by document id and place, leaves its
sentences in.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.buckets import bucket_count, dealt, exchanged, mixed
from tidemark.llm.common import join_sized, materialized, ragged, text_bytes, with_unique_ids

#: Least number of words of a run, by its number of sentences.
LEAST_WORDS = {2: 16, 3: 1}
LETTERS_PER_WORD = 2

_END = re.compile(rb"[.!?]+\s+|\n\s*|(?:" + "|".join("。！？｡").encode() + rb")+(?:" + "|".join("」』”’）").encode() + rb")*\s*")
#: UTF-8 letters of scripts without spaces between words: Thai, Lao, Tibetan, Burmese, Khmer, kana and Han.
_UNSPACED = re.compile(rb"\xe0[\xb8-\xbf].|\xe1[\x80-\x82\x9e\x9f].|\xe3[\x81-\xbf].|[\xe4-\xe9]..|\xf0[\xa0-\xb3]..", re.DOTALL)


def sentences(text: bytes) -> list[bytes]:
    """Cut a text after closing punctuation and line ends; the parts join to the text."""
    cuts = [0, *(m.end() for m in _END.finditer(text)), len(text)]
    return [text[a:b] for a, b in zip(cuts, cuts[1:], strict=False) if a < b]


def words_before(text: bytes, words: list[list[bytes]]) -> np.ndarray:
    """Number of words before each sentence and in all; two letters of a script without spaces count as one."""
    counts = [len(w) for w in words]
    if _UNSPACED.search(text):
        counts = [max(n, len(_UNSPACED.findall(b" ".join(w))) // LETTERS_PER_WORD) for n, w in zip(counts, words, strict=True)]
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def run_keys(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run, and its first sentence times 4 plus its number of sentences.

    Case and white space don't count.
    """
    words = [s.lower().split() for s in sentences(text)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(w)) for w in words), np.uint64, len(words))
    before = words_before(text, words)
    keys, places = [], []
    for n, least in LEAST_WORDS.items():
        first = np.flatnonzero(before[n:] - before[:-n] >= least)
        key = np.full(len(first), n, np.uint64)
        for k in range(n):
            key = mixed(key + hashes[first + k])
        keys.append(key)
        places.append(first * 4 + n)
    return np.concatenate(keys), np.concatenate(places)


def covered(places: list[int]) -> set[int]:
    """Sentences in the runs at ``places``."""
    return {k for p in places for k in range(p // 4, p // 4 + p % 4)}


def _later(keys, owners, places):
    """Sort by key, document and place; say which rows aren't their key's first."""
    order = np.lexsort((places, owners, keys))
    keys, owners, places = keys[order], owners[order], places[order]
    return keys, owners, places, np.concatenate(([False], keys[1:] == keys[:-1]))[:len(keys)]


def _repeated_runs(docs: DataFrame) -> DataFrame:
    """(id, runs): places of each document's runs that occur earlier in the corpus."""
    def emit(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        found = [run_keys(t) for t in text_bytes(batch.column(1))]
        owners = np.repeat(batch.column(0).to_numpy(zero_copy_only=False), [len(k) for k, _ in found])
        if not len(owners):
            return None
        keys, owners, places, later = _later(np.concatenate([k for k, _ in found]), owners, np.concatenate([p for _, p in found]))
        return dealt([(keys[~later], [keys[~later], owners[~later], places[~later].astype(np.int32)]),
                      (owners[later], [owners[later], places[later].astype(np.int32)])], bucket)

    def receive(keys, owners, places, known_owners, known_places) -> pa.Table:
        _, owners, places, later = _later(keys, owners, places)
        owners, places = np.concatenate((owners[later], known_owners)), np.concatenate((places[later], known_places))
        order = np.argsort(owners, kind="stable")
        ids, counts = np.unique(owners, return_counts=True)
        return pa.table({"id": ids, "runs": ragged(places[order], counts, pa.int32())})

    bucket = bucket_count(docs)
    found = exchanged(docs, emit, ["u8", "i8", "i4", "i8", "i4"], receive, "id long, runs array<int>")
    return found.groupBy("id").agg(F.flatten(F.collect_list("runs")).alias("runs"))


def with_sentences_removed(docs: DataFrame, id_column: str = "doc_id", text: str = "text", into: str = "sentences") -> DataFrame:
    """Add a struct column: ``n_sentences``, ``n_removed`` and the text that is ``kept``.

    A sentence goes if any run that covers it occurred before, in this document or
    one with a lesser id. Null and empty texts have no sentences and keep ''.
    Rows that repeat an id are documents of their own.
    """
    @F.arrow_udf("struct<n_sentences:bigint,n_removed:bigint,kept:string>")
    def kept(texts: pa.Array, runs: pa.Array) -> pa.Array:
        found = []
        for own, run in zip(text_bytes(texts), runs, strict=True):
            parts = sentences(own)
            gone = covered(run.as_py()) if run.is_valid else set()
            found.append((len(parts), len(gone), b"".join(p for k, p in enumerate(parts) if k not in gone).decode() if gone else own.decode()))
        columns = zip(*found, strict=True) if found else ([], [], [])
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.string()), strict=True)],
                                          ["n_sentences", "n_removed", "kept"])

    keyed, _ = with_unique_ids(docs, id_column, "__id")
    runs = materialized(_repeated_runs(keyed.select(F.col("__id").alias("id"), F.col(text).alias("text"))).select(
        F.col("id").alias("__id"), F.col("runs").alias("__runs")))
    return (join_sized(keyed, runs, ["__id"], "left", 256)
            .withColumn(into, kept.asNondeterministic()(text, "__runs")).drop("__id", "__runs"))
