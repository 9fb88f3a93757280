"""Co-trained quality classifiers: one reads a document's words, one only its page's shape and origin.

Both are logistic regressions over sets of features. In each round, either view
labels the unlabelled documents that it is surest of, and the other learns from
them. Labelled documents that no view learns from calibrate the two views and
their combination, which then scores every document.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import text_bytes

LABELLED_ROWS = 10_000
UNLABELLED_ROWS = 3_000
ROUNDS = 3
SURE = 0.97
WORD_FEATURES = 4_000
BEGINNING_BYTES = 5
PAGE_FEATURES = 500
LEAST_SCORE = 0.5

_LETTERS = bytes(c if c >= 128 or bytes([c]).isalpha() else 32 for c in range(256)).lower()
_SYMBOLS = re.compile(rb"[!#-&*+<=>@^_|~]{2,}")


def content_features(text: bytes) -> set:
    """Distinct lower-case words, beginnings of long words, and runs of symbols."""
    words = {*text.translate(_LETTERS).split()}
    return words | {w[:BEGINNING_BYTES] + b"-" for w in words if len(w) > BEGINNING_BYTES} | {*_SYMBOLS.findall(text)}


def page_features(text: bytes, lang: str | None, source: str | None) -> set:
    """Origin, and measures of the page's shape in steps; no words."""
    words, size = text.split(), max(1, len(text))
    upper = sum(map(text.count, map(bytes, zip(range(65, 91))))) / size
    symbols = len(text.translate(None, bytes(c for c in range(256) if c >= 128 or c <= 32 or bytes([c]).isalnum()))) / size
    digits = sum(map(text.count, b"0123456789")) / size
    lines = text.count(b"\n") + 1
    steps = {
        "length": int(math.log2(size)), "upper": int(20 * math.sqrt(upper)), "symbols": int(20 * math.sqrt(symbols)),
        "digits": int(20 * math.sqrt(digits)), "line": int(math.log2(size / lines)),
        "distinct": int(10 * len(set(words)) / max(1, len(words))), "word": int(2 * size / max(1, len(words))) if size < 40 * len(words) else 99,
        "lang": lang, "source": source,
    }
    return {*steps.items()}


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class View:
    """Weight of each feature that tells good documents from others, and the intercept."""

    weights: dict
    intercept: float

    def logit(self, features: Iterable) -> float:
        return self.intercept + sum(map(self.weights.get, features, repeat(0.0)))


class Samples:
    """Feature sets as arrays of feature numbers."""

    def __init__(self):
        self.numbers: dict = {}
        self.rows: list[np.ndarray] = []

    def add(self, features: set) -> None:
        self.rows.append(np.array([self.numbers.setdefault(f, len(self.numbers)) for f in features], np.int32))


def fitted(samples: list[np.ndarray], good: np.ndarray, n_features: int, most_features: int, faults_only: bool,
           steps: int = 400, penalty: float = 0.1) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic regression on the features most clearly tied to the label.

    With ``faults_only`` no feature speaks for a document, so that many ordinary
    words can't outweigh a bad one. Without both labels all weights are 0.
    """
    weights, n, rate = np.zeros(n_features), len(samples), float(good.mean()) if len(good) else 0.5
    if not n or not 0 < rate < 1:
        return weights, 4.0 * (2 * round(rate) - 1) if n else 0.0
    feature, row = np.concatenate(samples), np.repeat(np.arange(n), [len(s) for s in samples])
    counts, with_good = np.bincount(feature, minlength=n_features), np.bincount(feature, good[row], n_features)
    surprise = np.abs(with_good - counts * rate) / np.sqrt(counts * rate * (1 - rate) * np.maximum(1 - counts / n, 1e-3) + 0.3)
    surprise[counts < 3] = 0
    chosen = np.argsort(-surprise, kind="stable")[:most_features]
    chosen = chosen[surprise[chosen] > 3.5]
    number = np.full(n_features, -1)
    number[chosen] = np.arange(len(chosen))
    column, row = number[feature][number[feature] >= 0], row[number[feature] >= 0]
    own, intercept = np.zeros(len(chosen)), math.log(rate / (1 - rate))
    first, second = np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1)
    for step in range(1, steps + 1):
        error = _sigmoid(intercept + np.bincount(row, own[column], n)) - good
        slope = np.append(np.bincount(column, error[row], len(chosen)) + penalty * own, error.sum()) / n
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        move = 0.1 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
        own, intercept = own - move[:-1], intercept - move[-1]
        if faults_only:
            own = np.minimum(own, 0)
    weights[chosen] = own
    return weights, float(intercept)


@dataclass
class Classifier:
    """Both views, and the weights that combine their log-odds."""

    content: View
    page: View
    combination: np.ndarray

    def combined(self, logits: np.ndarray) -> np.ndarray:
        """Probability that a document is good by both views, given their log-odds."""
        return _sigmoid(self.combination[0] + np.clip(logits, -8, 8) @ self.combination[1:])

    def score(self, text: bytes, lang: str | None, source: str | None) -> tuple[float, float, float]:
        """Probability that a document is good by its words, by its page and by both."""
        views = np.array([self.content.logit(content_features(text)), self.page.logit(page_features(text, lang, source))])
        return *map(float, _sigmoid(views)), float(self.combined(views))


def _combined(logits: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Logistic regression of the label on the views' log-odds, by Newton's method."""
    x = np.column_stack([np.ones(len(logits)), np.clip(logits, -8, 8)])
    w = np.array([0.0, 0.5, 0.5])
    if not len(good) or good.min() == good.max():
        return w
    for _ in range(25):
        p = _sigmoid(x @ w)
        w = w - np.linalg.solve((x.T * (p * (1 - p))) @ x + 0.1 * np.eye(3), x.T @ (p - good) + 0.1 * (w - [0, 0.5, 0.5]))
    return w


def co_trained(rows: Iterable[tuple[bytes, str | None, str | None, bool | None]], rounds: int = ROUNDS) -> Classifier:
    """Fit both views on (text, lang, source, good); ``good`` is None for unlabelled rows."""
    views, labels = (Samples(), Samples()), []
    for text, lang, source, good in rows:
        views[0].add(content_features(text))
        views[1].add(page_features(text, lang, source))
        labels.append(good)
    labelled = [k for k, good in enumerate(labels) if good is not None]
    held = labelled[::4] if len(labelled) >= 40 else labelled
    train = [k for j, k in enumerate(labelled) if j % 4] if len(labelled) >= 40 else labelled
    pool = [k for k, good in enumerate(labels) if good is None]
    taught = [{k: bool(labels[k]) for k in train} for _ in views]
    for left in range(rounds, -1, -1):
        models = [fitted([view.rows[k] for k in known], np.array([*known.values()], float), len(view.numbers), size, faults_only)
                  for view, known, size, faults_only in zip(views, taught, (WORD_FEATURES, PAGE_FEATURES), (True, False), strict=True)]
        logits = np.array([[intercept + weights[row].sum() for row in view.rows] for view, (weights, intercept) in zip(views, models, strict=True)])
        if left:
            for v, chances in enumerate(_sigmoid(logits)):
                for k in pool:
                    if not 1 - SURE < chances[k] < SURE:
                        taught[1 - v].setdefault(k, bool(chances[k] > 0.5))
    good = np.array([bool(labels[k]) for k in held], float)
    combination = _combined(logits.T[held].reshape(-1, 2), good)
    return Classifier(*(View({f: float(weights[j]) for f, j in view.numbers.items() if weights[j]}, intercept)
                        for view, (weights, intercept) in zip(views, models, strict=True)), combination)


def training_rows(docs: DataFrame, labels: DataFrame, labelled: int = LABELLED_ROWS, unlabelled: int = UNLABELLED_ROWS) -> Iterator[tuple]:
    """A bounded random sample to fit on: up to ``labelled`` labelled rows and ``unlabelled`` others.

    A good document has quality 1 and isn't toxic; rows with a null label are left out.
    """
    marks = labels.where("doc_id is not null and quality is not null and toxic is not null").groupBy("doc_id").agg(
        (F.min("quality").eqNullSafe(1) & F.max("toxic").eqNullSafe(0)).alias("good"))
    by_chance = F.xxhash64("doc_id", F.lit(17))
    some = marks.orderBy(by_chance, "doc_id").limit(labelled)
    others = docs.select("doc_id").where("doc_id is not null").join(labels, "doc_id", "left_anti").orderBy(by_chance, "doc_id").limit(unlabelled)
    chosen = some.unionByName(others.select("doc_id", F.lit(None).cast("boolean").alias("good")))
    found = docs.select("doc_id", "text", "lang", "source").join(F.broadcast(chosen), "doc_id")
    for r in found.orderBy(by_chance, "doc_id").toLocalIterator():
        yield (r["text"] or "").encode(), r["lang"], r["source"], r["good"]


def scored_documents(docs: DataFrame, labels: DataFrame, into: str = "quality") -> DataFrame:
    """Add a struct column of scores from 0 to 1: ``content_score``, ``page_score``, ``score`` and ``keep``.

    ``docs`` has doc_id, text, lang and source; ``labels`` doc_id, quality and
    toxic. The classifiers are fitted on the bounded sample of ``training_rows``
    and score every document over its whole text. A null text is scored as an
    empty one. ``keep`` says that the score is at least 0.5, however many labels
    there are; without labels every document is kept.
    """
    model = docs.sparkSession.sparkContext.broadcast(co_trained(training_rows(docs, labels)))

    @F.arrow_udf("struct<content_score:double,page_score:double,score:double,keep:boolean>")
    def scores(texts: pa.Array, langs: pa.Array, sources: pa.Array) -> pa.Array:
        found = [model.value.score(*row) for row in zip(text_bytes(texts), langs.to_pylist(), sources.to_pylist(), strict=True)]
        columns = np.array(found).reshape(-1, 3)
        return pa.StructArray.from_arrays([*(pa.array(c) for c in columns.T.copy()), pa.array(columns[:, 2] >= LEAST_SCORE)],
                                          ["content_score", "page_score", "score", "keep"])

    return docs.withColumn(into, scores.asNondeterministic()("text", "lang", "source"))
