"""Top collocations of each language by branch and bound over phrase prefixes.

A phrase's score compares how often it occurs with how often its parts would meet
by chance: ``1000 * a * n / (l * r)`` for the weakest cut into a first part (``l``
occurrences) and a rest (``r``), in a language of ``n`` words. As ``a`` is at most
``r``, no phrase that begins with word w can score above ``1000 * n / f(w)``.

So phrases are grown from the words with the highest bound, the rarest ones, in
waves. After each wave, the phrases found give a lower bound for the score that
the last place of the ranking will have. Once no other first word can reach it,
growth stops, and the exact scores of the phrases that still can are computed.

Words and phrases are told apart by 64-bit hashes within a language. Texts are split
once and stored as the hashes of their words, which every wave reads. What tasks
need to know of them (which words are frequent, which begin phrases of this wave)
comes as bitmaps of bounded size. A bitmap may let other phrases through; these
are dropped once their counts are known, so results don't depend on its size.
"""

from __future__ import annotations

from array import array
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import materialized, text_bytes

LEAST_COUNT = 100
MOST_WORDS = 5
PLACES = 2000
NO_LANGUAGE = "und"
GROWTH = 8  # how far a wave reaches while no bound is known yet
LARGEST_BITMAP = 1 << 29  # bits
CHUNK_WORDS = 2_000_000

_SEPARATORS = bytes(10 if c in b".,;:!?\n\v\f\r" else 32 if c == 9 else c for c in bytes(range(256)).lower())
_GAP, _END = 1, 0  # codes of an empty string between two spaces and of a piece's end
_P1, _P2, _P3, _P4, _P5 = (np.uint64(p) for p in (
    0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))


def _turned(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def chained(seed: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """XXH64 of each 8-byte code with a seed of its own: what ``F.xxhash64`` computes for a further long column."""
    x = (seed + _P5 + np.uint64(8)) ^ (_turned(codes * _P2, 31) * _P1)
    x = _turned(x, 27) * _P1 + _P4
    x = (x ^ (x >> np.uint64(33))) * _P2
    x = (x ^ (x >> np.uint64(29))) * _P3
    return x ^ (x >> np.uint64(32))


class Vocabulary(dict):
    """Numbers of a language's words in the order of their first use, with their 64-bit codes and how often they occur."""

    def __init__(self):
        super().__init__({b"": 0, b"\n": 1})
        self.codes, self.counts = array("Q", (_GAP, _END)), np.zeros(2, np.int64)

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        self.codes.append(xxhash.xxh64_intdigest(word, 42))
        return number

    def encoded(self, texts: list[np.ndarray]) -> list[bytes]:
        """Count the words of texts given as numbers, and return the texts as codes."""
        counts = np.bincount(np.concatenate(texts), minlength=len(self))
        counts[:len(self.counts)] += self.counts
        self.counts, codes = counts, np.array(self.codes)
        return [codes[numbers[numbers != 0]].tobytes() for numbers in texts]


def split_words(text: bytes) -> list[bytes]:
    """Words of a text, with a newline at the end of each piece and empty strings between."""
    return text.translate(_SEPARATORS).replace(b"\n", b" \n ").split(b" ")


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text as the codes of its words; the words themselves with their counts follow in rows of their own."""
    known: defaultdict[str, Vocabulary] = defaultdict(Vocabulary)
    held: defaultdict[str, list[np.ndarray]] = defaultdict(list)

    def texts():
        for lang, numbers in held.items():
            yield _rows(lang, codes=known[lang].encoded(numbers))
        held.clear()

    def words():
        for lang, found in known.items():
            yield _rows(lang, word=list(found)[2:], f=found.counts[2:])
        known.clear()

    for batch in batches:
        size = 0
        for lang, text in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1)), strict=True):
            found = split_words(text)
            held[lang].append(np.fromiter(map(known[lang].__getitem__, found), np.int32, len(found)))
            size += len(found)
            if size > CHUNK_WORDS:
                yield from texts()
                size = 0
        yield from texts()
        if sum(map(len, known.values())) > 500_000:
            yield from words()
    yield from words()


def _rows(lang: str, codes: list | None = None, word: list | None = None, f: np.ndarray | None = None) -> pa.RecordBatch:
    size = len(word if codes is None else codes)
    columns = [pa.nulls(size, kind) if c is None else pa.array(c, kind) for c, kind in ((codes, pa.binary()), (word, pa.binary()), (f, pa.int64()))]
    return pa.RecordBatch.from_arrays([pa.array([lang] * size, pa.string()), columns[0], columns[1].cast(pa.string()), columns[2]],
                                      ["lang", "codes", "word", "f"])


def word_streams(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray]]:
    """Languages with the codes of many texts' words in a row; 0 stands between pieces."""
    held: dict[str, list[np.ndarray]] = {}
    sizes: Counter = Counter()
    end = np.zeros(1, np.uint64)
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            codes = np.frombuffer(text.as_buffer(), np.uint64)
            held.setdefault(lang, [end]).extend((codes, end))
            sizes[lang] += len(codes)
            if sizes[lang] > CHUNK_WORDS:
                yield lang, np.concatenate(held.pop(lang))
                del sizes[lang]
    for lang, parts in held.items():
        yield lang, np.concatenate(parts)


def key_of(*codes: Column | str) -> Column:
    """Hash of a phrase: its language, then the codes of its words."""
    return F.xxhash64("lang", *codes)


class Bitmap:
    """A set of hashes as a bitmap whose size has an upper bound; it may hold others too."""

    def __init__(self, keys: DataFrame):
        """``keys`` has one long column; the bitmap gets 16 bits a key up to its largest size."""
        members = keys.count()
        self.size = min(LARGEST_BITMAP, max(1 << 16, 1 << (16 * members).bit_length()))
        place = F.pmod(F.col(keys.columns[0]), F.lit(self.size)) + 1
        parts = keys.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
        self.bits = np.zeros(self.size // 8, np.uint8)
        for part, bits in parts.collect():
            self.bits[(part - 1) * 4096:part * 4096] = np.frombuffer(bits, np.uint8)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        place = keys & np.uint64(self.size - 1)  # the size is a power of two
        return (self.bits[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _seed(lang: str) -> np.uint64:
    return np.uint64(xxhash.xxh64_intdigest(lang.encode(), 42))


def _starts(stream: np.ndarray, seed: np.uint64, frequent: Bitmap, first: Bitmap) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes with rare words set to 0, where phrases of this wave begin, and the hashes of their first two words."""
    words = chained(np.full(len(stream), seed), stream)
    codes = np.where((stream != _END) & frequent.holds(words), stream, np.uint64(0))
    at = np.flatnonzero((codes[:-1] != 0) & (codes[1:] != 0) & first.holds(words[:-1]))
    return codes, at, chained(words[at], codes[at + 1])


def _tasks(docs: DataFrame, run: Callable[[str, np.ndarray], pa.RecordBatch | None], schema: str) -> DataFrame:
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, stream in word_streams(batches):
            out = run(lang, stream)
            if out is not None and out.num_rows:
                yield out
    return docs.mapInArrow(each, schema)


def _key_counts(keys: np.ndarray) -> pa.RecordBatch:
    found, counts = np.unique(keys, return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], ["key", "n"])


def _grown(docs: DataFrame, frequent, first, least: int, most_words: int) -> DataFrame:
    """All phrases of at least ``least`` occurrences that begin with the wave's first words.

    First the pairs are counted, then the phrases that begin with a frequent pair.
    ``inside`` says that a phrase occurs only within one phrase longer by a word.
    """
    pairs = _tasks(docs, lambda lang, s: _key_counts(_starts(s, _seed(lang), frequent.value, first.value)[2]), "key long, n long")
    pairs = pairs.groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("key")
    spark = docs.sparkSession
    kept = spark.sparkContext.broadcast(Bitmap(materialized(pairs)))
    names = [f"c{k}" for k in range(most_words)]

    def windows(lang: str, stream: np.ndarray) -> pa.RecordBatch:
        codes, at, keys = _starts(stream, _seed(lang), frequent.value, first.value)
        at = at[kept.value.holds(keys)]
        padded = np.concatenate((codes, np.zeros(most_words, np.uint64)))
        columns, whole = [padded[at]], np.ones(len(at), bool)
        for k in range(1, most_words):
            following = padded[at + k]
            whole &= following != 0
            columns.append(np.where(whole, following, np.uint64(0)))
        columns.append(codes[at - 1])  # a stream begins with a piece's end, so there is one before
        total = np.zeros(len(at), np.uint64)
        for column in columns:
            total = chained(total, column)
        _, rows, counts = np.unique(total, return_index=True, return_counts=True)
        return pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(rows), pa.string()), *(pa.array(c[rows].view(np.int64)) for c in columns), pa.array(counts)],
            ["lang", *names, "before", "n"])

    found = _tasks(docs, windows, "lang string, " + ", ".join(f"{c} long" for c in names) + ", before long, n long")
    none = F.lit(0).cast("long")
    prefixes = F.array(*[F.when(F.col(names[k - 1]) != 0, F.struct(
        F.array(*names[:k]).alias("codes"), (F.col(names[k]) if k < most_words else none).alias("after"))) for k in range(2, most_words + 1)])
    rows = found.select("lang", "before", "n", F.explode(F.array_compact(prefixes)).alias("p")).select("lang", "before", "n", "p.*")
    counted = rows.groupBy("lang", "codes").agg(
        F.sum("n").alias("a"), F.min("before").alias("b0"), F.max("before").alias("b1"), F.min("after").alias("a0"), F.max("after").alias("a1"))
    one = ((F.col("b0") == F.col("b1")) & (F.col("b0") != 0)) | ((F.col("a0") == F.col("a1")) & (F.col("a0") != 0))
    return counted.where(F.col("a") >= least).select("lang", "codes", "a", (one & (F.size("codes") < most_words)).alias("inside"))


def _part_key(codes: Column, begin: int, end: int) -> Column:
    return key_of(*[codes[k] for k in range(begin, end)])


def _by_length(codes: Column, most_words: int, made: Callable[[int], Column]) -> Column:
    out = made(2)
    for size in range(3, most_words + 1):
        out = F.when(F.size(codes) == size, made(size)).otherwise(out)
    return out


def _wide(column: Column | str) -> Column:
    return (F.col(column) if isinstance(column, str) else column).cast("decimal(20,0)")


def _score(a: Column | str, n: Column | str, left: Column | str, right: Column | str) -> Column:
    """Exact ``floor(1000 * a * n / (left * right))`` of whole numbers."""
    top, bottom = _wide(a) * _wide(n) * F.lit(1000), _wide(left) * _wide(right)
    return F.floor((top - top % bottom) / bottom).cast("long")


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = LEAST_COUNT,
                 most_words: int = MOST_WORDS, places: int = PLACES) -> DataFrame:
    """The highest-scoring phrases of 2 to ``most_words`` words of each language.

    Words are lower-cased (A-Z) runs without blanks; phrases don't cross any of
    ``.,;:!?`` or line ends. Phrases of fewer than ``least`` occurrences don't
    count, nor do phrases that occur only within one longer phrase. Returns lang,
    rank (from 1: by score, then occurrences, then the phrase's bytes), phrase, a
    (occurrences), l and r (those of the two parts of the weakest cut), n (words of
    the language) and score. A null text is empty, a null language ``und``. Other
    columns of ``docs`` are ignored, whatever their names. A table without frequent
    phrases gives no rows.
    """
    spark = docs.sparkSession
    docs = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), F.col(text).alias("text"))
    read = materialized(docs.mapInArrow(_encode, "lang string, codes binary, word string, f long"))
    docs = read.where(F.col("codes").isNotNull()).select("lang", "codes")
    words = materialized(read.where(F.col("word").isNotNull()).groupBy("lang", "word").agg(F.sum("f").alias("f")))
    totals = {r.lang: r.n for r in words.groupBy("lang").agg(F.sum("f").alias("n")).collect()}
    known = materialized(words.where(F.col("f") >= least).withColumn("code", F.xxhash64("word")).withColumn("key", key_of("code")))
    if known.isEmpty():
        return _no_rows(spark)
    frequent = spark.sparkContext.broadcast(Bitmap(known.select("key")))
    most = {r.lang: r.f for r in known.groupBy("lang").agg(F.max("f").alias("f")).collect()}
    sizes = spark.createDataFrame([(k, v) for k, v in totals.items()], "lang string, n long")

    grown, floors = None, {}
    reached = dict.fromkeys(most, 0)  # the most frequent first word whose phrases are known
    aims = dict.fromkeys(most, least * GROWTH)
    while aims:
        bands = F.broadcast(spark.createDataFrame([(k, reached[k], v) for k, v in aims.items()], "lang string, above long, most long"))
        first = known.join(bands, "lang").where("f > above and f <= most").select("key", F.col("f").alias("f1"))
        begin = spark.sparkContext.broadcast(Bitmap(first.select("key")))
        found = _grown(docs, frequent, begin, least, most_words).withColumn("key", key_of(F.col("codes")[0]))
        found = found.join(first, "key")  # drops what the bitmap let through
        last = known.select(F.col("key").alias("last"), F.col("f").alias("f2"))
        found = found.withColumn("last", key_of(F.element_at("codes", -1))).join(last, "last").join(F.broadcast(sizes), "lang")
        # A rest occurs at most as often as its last word, and a first part as its first one.
        found = materialized(found.select("lang", "codes", "a", "inside", "f1", "f2", "n", _score("a", "n", "f1", "f2").alias("least_score")))
        grown = found if grown is None else grown.unionByName(found)
        reached.update(aims)
        place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("least_score")))
        floors = {r.lang: r.least_score for r in grown.where("not inside").withColumn("place", place).where(F.col("place") == places).collect()}
        aims = {}
        for name, highest in most.items():
            # Phrases whose first word is more frequent than this score less than the last place.
            needed = 1000 * totals[name] // floors[name] if floors.get(name) else reached[name] * GROWTH
            if reached[name] < min(needed, highest):
                aims[name] = min(needed, highest)

    limits = F.broadcast(spark.createDataFrame([(k, floors.get(k, 0)) for k in most], "lang string, floor long"))
    hopeful = grown.where("not inside").join(limits, "lang").where(_score(F.lit(1), "n", F.greatest("f1", "f2"), F.lit(1)) >= F.col("floor"))
    return _ranked(docs, hopeful, grown, known, words, most_words, places)


def _ranked(docs: DataFrame, hopeful: DataFrame, grown: DataFrame, known: DataFrame, words: DataFrame,
            most_words: int, places: int) -> DataFrame:
    """Exact scores of the phrases that may get a place, and the places."""
    spark, codes = docs.sparkSession, F.col("codes")
    cuts = _by_length(codes, most_words, lambda size: F.array(*[
        F.struct(F.lit(k).alias("cut"), _part_key(codes, 0, k).alias("left"), _part_key(codes, k, size).alias("right")) for k in range(1, size)]))
    cut = materialized(hopeful.select("lang", "codes", "a", "n", F.explode(cuts).alias("c")).select("lang", "codes", "a", "n", "c.*"))
    asked = spark.sparkContext.broadcast(Bitmap(cut.where(F.size("codes") - F.col("cut") > 1).select("right").distinct()))

    def rests(lang: str, stream: np.ndarray) -> pa.RecordBatch:
        keys, found = chained(np.full(len(stream), _seed(lang)), stream), [np.empty(0, np.uint64)]
        inside = stream != _END
        for k in range(1, most_words - 1):
            keys = chained(keys[:-1], stream[k:])
            inside = inside[:-1] & (stream[k:] != _END)
            found.append(keys[inside & asked.value.holds(keys)])
        return _key_counts(np.concatenate(found))

    counts = _tasks(docs, rests, "key long, n long").groupBy("key").agg(F.sum("n").alias("f"))
    single = known.select("key", "f")
    prefix = grown.select(_by_length(codes, most_words, lambda size: _part_key(codes, 0, size)).alias("left"), F.col("a").alias("l"))
    left = prefix.unionByName(single.select(F.col("key").alias("left"), F.col("f").alias("l")))
    right = counts.unionByName(single).select(F.col("key").alias("right"), F.col("f").alias("r"))
    scored = cut.join(left, "left").join(right, "right").withColumn("score", _score("a", "n", "l", "r"))
    weakest = scored.groupBy("lang", "codes").agg(F.min(F.struct("score", "cut", "l", "r", "a", "n")).alias("s")).select("lang", "codes", "s.*")
    best = F.rank().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a")))
    winners = weakest.withColumn("place", best).where(F.col("place") <= places).drop("place")
    spelled = winners.select("lang", "codes", F.posexplode("codes").alias("at", "code")).join(known.select("lang", "code", "word"), ["lang", "code"])
    spelled = spelled.groupBy("lang", "codes").agg(F.array_join(F.array_sort(F.collect_list(F.struct("at", "word")))["word"], " ").alias("phrase"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = winners.join(spelled, ["lang", "codes"]).withColumn("rank", F.row_number().over(order).cast("long"))
    return ranked.where(F.col("rank") <= places).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _no_rows(spark) -> DataFrame:
    return spark.createDataFrame([], "lang string, rank long, phrase string, a long, l long, r long, n long, score long")
