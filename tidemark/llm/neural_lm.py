"""Scoring texts with a log-bilinear language model that tasks train in numpy.

The model predicts each word's class from the classes of the two words before it.
The most frequent words are classes of their own; all others share one with the
words that end alike. A word's probability is its class's times its share of the
class's training tokens, so probabilities add up to one over the whole vocabulary
with one unknown word a class, however large the vocabulary grows.

Training is noise-contrastive: batches of words are told apart from words drawn by
frequency. Each task trains on its own documents from common parameters; Spark
averages what the tasks return, and the next round goes on from there with other
documents, until each training document was used once. Scores are normalised: matrix
products give the scores of every class after each context. A worker keeps the sums
by context, so it needs them once however often the context occurs.

Counts of the most frequent words travel to all tasks, in a table of fixed size. The
counts of all other words are joined.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import materialized, text_bytes, with_unique_ids

OWN_CLASSES = 767
ENDINGS = 256
CARRIED_WORDS = 1 << 19  # at most
SIZE = 24  # of the vectors
BATCH = 512
NOISE = 32
RATE = 0.2
CHUNK_TOKENS = 200_000
SLICES = (1, 5, 16)  # rounds use these sixteenths of the training documents: 0, 1 to 4, 5 to 15

_END = b" "  # ends each text; no word has a space


def _key(word: bytes) -> int:
    """XXH64 as a signed number."""
    value = xxhash.xxh64_intdigest(word)
    return value - (value >> 63 << 64)


def _keys(words: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64).view(np.int64)


def _ending(word: bytes) -> int:
    return xxhash.xxh32_intdigest(word[-2:]) % ENDINGS


@dataclass
class Vocabulary:
    """Training counts: those of the most frequent words, and sums over the others by ending."""

    keys: list[int]  # most frequent first
    counts: np.ndarray
    endings: np.ndarray
    ending_tokens: np.ndarray  # of words without a class of their own
    ending_words: np.ndarray
    own: int  # the first words, with a class each; class 0 is the end of a text

    @cached_property
    def classes(self) -> int:
        return 1 + self.own + ENDINGS

    @cached_property
    def word_codes(self) -> WordCodes:
        return WordCodes(self.keys)

    @cached_property
    def class_of(self) -> np.ndarray:
        """Class of each code: carried words, then other words by ending, then the end."""
        shared = 1 + self.own + np.concatenate((self.endings, np.arange(ENDINGS)))
        shared[:min(self.own, len(self.keys))] = np.arange(1, min(self.own, len(self.keys)) + 1)
        return np.append(shared, 0).astype(np.int32)

    def class_counts(self, texts: int) -> np.ndarray:
        own = np.zeros(self.own)
        own[:len(self.counts[:self.own])] = self.counts[:self.own]
        return np.concatenate(([texts], own, self.ending_tokens))

    def log_counts(self, texts: int) -> np.ndarray:
        """log10(count + 0.5) by code; 0 for words that aren't carried."""
        return np.concatenate((np.log10(self.counts + 0.5), np.zeros(ENDINGS), [np.log10(texts + 0.5)]))

    def log_shares(self) -> np.ndarray:
        """log10 of a word's share of its class by code; without log10(count + 0.5) for words that aren't carried."""
        whole = np.log10(self.ending_tokens + 0.5 * (self.ending_words + 1))
        shares = np.concatenate((np.log10(self.counts + 0.5) - whole[self.endings], -whole, [0.0]))
        shares[:min(self.own, len(self.keys))] = 0
        return shares


class WordCodes(dict):
    """Code of each word: its place among the carried words, or the number of those plus its ending."""

    def __init__(self, keys: list[int]):
        super().__init__()
        self.places = {key: k for k, key in enumerate(keys)}

    def __missing__(self, word: bytes) -> int:
        if len(self) > 1_000_000:
            self.clear()
        place = len(self.places) + ENDINGS if word == _END else self.places.get(_key(word))
        self[word] = value = len(self.places) + _ending(word) if place is None else place
        return value


class Model:
    """Log-bilinear: a context's vector is the weighted sum of its classes' vectors.

    Once it has given probabilities, its parameters must stay as they are.
    """

    def __init__(self, parameters: np.ndarray, classes: int):
        """``parameters`` has a row a class (vector as target, bias), one a class (as context) and one a position."""
        self.all = parameters
        self.target, self.bias = parameters[:classes, :SIZE], parameters[:classes, SIZE]
        self.context, self.position = parameters[classes:2 * classes, :SIZE], parameters[2 * classes:, :SIZE]

    @classmethod
    def new(cls, counts: np.ndarray) -> Model:
        """Small random vectors; the biases make it predict the training frequencies."""
        draw = np.random.default_rng(0)
        start = draw.normal(0, 0.1, (2 * len(counts) + 2, SIZE + 1))
        start[:, SIZE], start[2 * len(counts):, :SIZE] = 0, 1
        start[:len(counts), SIZE] = np.log((counts + 0.5) / (counts + 0.5).sum())
        return cls(start.astype(np.float32), len(counts))

    @cached_property
    def norms(self) -> np.ndarray:
        """Logarithms of the sums over all classes, by context; 0 where there is none yet. Only rows in use take memory."""
        return np.zeros(len(self.target) ** 2, np.float32)

    def expected(self, near: np.ndarray, far: np.ndarray) -> np.ndarray:
        """Vectors of contexts, from those of the last class and the one before."""
        return self.position[0] * near + self.position[1] * far

    def log_probabilities(self, classes: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Natural logarithm of each class's probability after its context, a row of two classes, the nearer first."""
        own = len(self.target)
        contexts = before[:, 0].astype(np.int64) * own + before[:, 1]
        new = np.unique(contexts[self.norms[contexts] == 0])
        for k in range(0, len(new), 4096):
            some = new[k:k + 4096]
            scores = self.expected(self.context.take(some // own, 0), self.context.take(some % own, 0)) @ self.target.T + self.bias
            top = scores.max(1)
            scores -= top[:, None]
            self.norms[some] = np.log(np.exp(scores, out=scores).sum(1)) + top
        scores = np.empty(len(classes), np.float32)
        for k in range(0, len(classes), 4096):
            near, far = self.context.take(before[k:k + 4096, 0], 0), self.context.take(before[k:k + 4096, 1], 0)
            scores[k:k + 4096] = np.einsum("ij,ij->i", self.expected(near, far), self.target.take(classes[k:k + 4096], 0))
        return scores + self.bias[classes] - self.norms[contexts]


def _added(into: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Add each of ``values`` to its row."""
    order = np.argsort(rows, kind="stable")
    rows = rows[order]
    starts = np.flatnonzero(np.concatenate(([True], rows[1:] != rows[:-1])))
    into[rows[starts]] += np.add.reduceat(values.take(order, 0), starts)


class Trainer:
    """Noise-contrastive estimation with a step size for each parameter."""

    def __init__(self, model: Model, counts: np.ndarray, seed: int):
        self.model, self.draw = model, np.random.default_rng(seed)
        share = (counts + 0.5) / (counts + 0.5).sum()
        self.upto, self.expected_noise = np.cumsum(share), np.log(NOISE * share).astype(np.float32)
        self.squares = np.full_like(model.all, 1e-2)

    def learn(self, classes: np.ndarray, before: np.ndarray) -> None:
        for k in range(0, len(classes), BATCH):
            self._step(classes[k:k + BATCH], before[k:k + BATCH])

    def _step(self, classes: np.ndarray, before: np.ndarray) -> None:
        model, n = self.model, len(self.model.target)
        noise = np.minimum(np.searchsorted(self.upto, self.draw.random(NOISE)), n - 1)
        target, others = model.target.take(classes, 0), model.target.take(noise, 0)
        contexts = [model.context.take(before[:, k], 0) for k in range(2)]
        vectors = model.expected(*contexts)
        real = np.einsum("ij,ij->i", vectors, target) + model.bias[classes] - self.expected_noise[classes]
        false = vectors @ others.T + model.bias[noise] - self.expected_noise[noise]
        real, false = -1 / (1 + np.exp(np.clip(real, -30, 30))), 1 / (1 + np.exp(-np.clip(false, -30, 30)))
        slope = np.zeros_like(model.all)
        _added(slope, classes, np.column_stack((real[:, None] * vectors, real)))
        _added(slope, noise, np.column_stack((false.T @ vectors, false.sum(0))))
        back = real[:, None] * target + false @ others
        for k in range(2):
            _added(slope[n:2 * n, :SIZE], before[:, k], back * model.position[k])
            slope[2 * n + k, :SIZE] = (back * contexts[k]).sum(0)
        slope /= len(classes)
        self.squares += slope * slope
        model.all -= RATE * slope / np.sqrt(self.squares)


def _texts(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[tuple[list, list[list[bytes]], np.ndarray, np.ndarray]]:
    """Chunks of ids, words of each text with its end, codes of all words, and lengths."""
    ids, words, codes, size = [], [], [], 0
    known = vocabulary.word_codes

    def chunk():
        return ids, words, np.concatenate(codes), np.array([len(w) for w in words])

    for batch in batches:
        for number, text in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1)), strict=True):
            found = text.lower().split()
            found.append(_END)
            ids.append(number)
            words.append(found)
            codes.append(np.fromiter(map(known.__getitem__, found), np.int32, len(found)))
            size += len(found)
            if size >= CHUNK_TOKENS:
                yield chunk()
                ids, words, codes, size = [], [], [], 0
    if ids:
        yield chunk()


def _contexts(classes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The two classes before each word; before its beginning, a text has ends."""
    before = np.zeros((len(classes), 2), np.int32)
    before[1:, 0], before[2:, 1] = classes[:-1], classes[:-2]
    starts = np.cumsum(lengths) - lengths
    before[starts] = 0
    seconds = starts[lengths > 1] + 1
    before[seconds, 1] = 0
    return before


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()

    def packed():
        return pa.RecordBatch.from_arrays([pa.array(_keys(counts)), pa.array([_ending(w) for w in counts], pa.int32()),
                                           pa.array(list(counts.values()), pa.int64())], ["key", "ending", "c"])
    for batch in batches:
        for text in text_bytes(batch.column(0)):
            counts.update(text.lower().split())
        if len(counts) > 500_000:
            yield packed()
            counts.clear()
    yield packed()


def trained(docs: DataFrame, vocabulary: Vocabulary, texts: int) -> Model:
    """Train on ``docs`` (id, text): each document once, in rounds that end with an average over the tasks."""
    counts = vocabulary.class_counts(texts)
    model, spark = Model.new(counts), docs.sparkSession
    columns = [f"v{k}" for k in range(SIZE + 1)]
    slice_of = F.pmod(F.xxhash64("id"), F.lit(SLICES[-1]))
    words = spark.sparkContext.broadcast(vocabulary)
    for begin, end in zip((0, *SLICES), SLICES, strict=False):
        start = spark.sparkContext.broadcast(model.all)

        def learn(batches: Iterator[pa.RecordBatch], start=start, seed=begin) -> Iterator[pa.RecordBatch]:
            own = Model(start.value.copy(), words.value.classes)
            trainer, tokens = Trainer(own, counts, seed), 0
            for _, _, codes, lengths in _texts(batches, words.value):
                classes = words.value.class_of[codes]
                trainer.learn(classes, _contexts(classes, lengths))
                tokens += len(classes)
            if tokens:
                weighted = own.all.astype(np.float64) * tokens
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(weighted))), pa.array(np.full(len(weighted), tokens)), *map(pa.array, weighted.T)],
                                                 ["row", "tokens", *columns])

        schema = "row long, tokens long, " + ", ".join(f"{c} double" for c in columns)
        rows = docs.where((slice_of >= begin) & (slice_of < end)).mapInArrow(learn, schema)
        means = rows.groupBy("row").agg(*[(F.sum(c) / F.sum("tokens")).alias(c) for c in columns]).toPandas()
        if len(means):
            model = Model(means.sort_values("row")[columns].to_numpy(np.float32), vocabulary.classes)
    return model


def _vocabulary(counts: DataFrame, carried: int, own: int) -> Vocabulary:
    """Carry the most frequent words, and sum up the rest by ending.

    These are the words that make up more than one in ``carried`` tokens; there can't be more of them than that.
    """
    total = counts.agg(F.coalesce(F.sum("c"), F.lit(0))).first()[0]
    most = counts.where(F.col("c") * carried > total).toPandas().sort_values(["c", "key"], ascending=[False, True], ignore_index=True)
    tokens, words = np.zeros(ENDINGS), np.zeros(ENDINGS)
    for row in counts.groupBy("ending").agg(F.sum("c").alias("tokens"), F.count("*").alias("words")).collect():
        tokens[row.ending], words[row.ending] = row.tokens, row.words
    first = most[:own]
    np.subtract.at(tokens, first.ending.to_numpy(int), first.c.to_numpy(float))
    np.subtract.at(words, first.ending.to_numpy(int), 1)
    return Vocabulary(most.key.tolist(), most.c.to_numpy(float), most.ending.to_numpy(int), tokens, words, own)


def language_scores(docs: DataFrame, held_out: Column, id_column: str = "doc_id", text: str = "text",
                    carried: int = CARRIED_WORDS, own: int = OWN_CLASSES) -> DataFrame:
    """Score every text with a model trained on the rows where ``held_out`` isn't true.

    Words are lower-cased (A-Z) runs without white space; each text ends with one
    more token. Returns one row per row of ``docs``: its id, held_out, n_tokens,
    n_known (tokens seen in training), train_tokens, base_score (log10 probability
    by smoothed frequency alone) and score (by the model). A null text is empty.
    Ids may be null or repeat; other columns are ignored, whatever their names. If
    nothing is left to train on, every word is unknown.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_column).alias("name"), F.col(text).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    rows, unique = with_unique_ids(rows, "name")
    training = rows.where(~F.col("held_out"))
    counts = materialized(training.select("text").mapInArrow(_count_words, "key long, ending int, c long").groupBy("key", "ending").agg(F.sum("c").alias("c")))
    texts = training.count()
    seen = counts.agg(F.coalesce(F.sum("c"), F.lit(0)).alias("tokens"), F.count("*").alias("words")).first()
    tokens, distinct = seen.tokens + texts, seen.words + (texts > 0)
    vocabulary = _vocabulary(counts, carried, own)
    model = trained(training.select("id", "text"), vocabulary, texts)
    shared = spark.sparkContext.broadcast((vocabulary, model))
    per_token = float(np.log10(tokens + 0.5 * (distinct + 1)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, ready = shared.value
        log_counts, log_shares = words.log_counts(texts), words.log_shares()
        carried_words = len(words.keys)
        for ids, found, codes, lengths in _texts(batches, words):
            classes = words.class_of[codes]
            by_model = ready.log_probabilities(classes, _contexts(classes, lengths)) / np.log(10) + log_shares[codes]
            others = (codes >= carried_words) & (codes < carried_words + ENDINGS)
            starts = np.cumsum(lengths) - lengths
            ends_known = texts > 0
            known = np.where(others, 0, np.where(codes < carried_words, 1, ends_known))
            sums = [np.add.reduceat(v, starts) for v in (known, log_counts[codes], by_model)]
            whole = [np.array(ids), _spread_keys(ids), np.zeros(len(ids), np.int64), lengths, sums[0], sums[1] - lengths * per_token, sums[2]]
            rare = _counted(np.repeat(np.array(ids, np.int64), lengths)[others], _keys(compress(chain.from_iterable(found), others.tolist())))
            rare += [np.zeros(len(rare[0]))] * 4
            kinds = [pa.int64()] * 5 + [pa.float64()] * 2
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate((a, b)).astype(k.to_pandas_dtype()), k) for a, b, k in zip(whole, rare, kinds, strict=True)],
                ["id", "key", "times", "n_tokens", "n_known", "base", "score"])

    parts = rows.select("id", "text").mapInArrow(score, "id long, key long, times long, n_tokens long, n_known long, base double, score double")
    parts = parts.join(counts.select("key", "c"), "key", "left")
    rare = F.col("times") * F.log10(F.coalesce("c", F.lit(0)) + 0.5)
    scored = parts.groupBy("id").agg(
        F.sum("n_tokens").alias("n_tokens"), F.sum(F.col("n_known") + F.when(F.col("c") > 0, F.col("times")).otherwise(0)).alias("n_known"),
        F.sum(F.col("base") + rare).alias("base_score"), F.sum(F.col("score") + rare).alias("score"))
    return scored.join(rows.select("id", "name", "held_out"), "id").select(
        F.col("name").alias(id_column), "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")


def _counted(ids: np.ndarray, keys: np.ndarray) -> list[np.ndarray]:
    """Distinct pairs of id and key, and how often each occurs."""
    order = np.lexsort((keys, ids))
    ids, keys = ids[order], keys[order]
    starts = np.flatnonzero(np.concatenate(([True], (ids[1:] != ids[:-1]) | (keys[1:] != keys[:-1])))[:len(ids)])
    return [ids[starts], keys[starts], np.diff(np.append(starts, len(ids)))]


def _spread_keys(ids: list[int]) -> np.ndarray:
    """Any keys for the rows of whole texts, so that the join deals them evenly; with ``times`` of 0 a match adds nothing."""
    return np.array(ids, np.int64) * np.int64(0x2545F4914F6CDD1D)
