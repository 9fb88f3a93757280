"""The language model's counts against plain ones; its probabilities, and its score on held-out texts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm.neural_lm import ENDINGS, Model, Vocabulary, language_scores

SCHEMA = "doc_id long, text string, held boolean"


def made_up(docs=400):
    """Made-up texts in two languages whose words differ, and words that follow each other in pairs."""
    draw, rows = random.Random(3), []
    for k in range(docs):
        tongue = draw.choice("xy")
        words = [f"{tongue}{int(draw.expovariate(0.08))}{tongue}" for _ in range(120)]
        rows.append((k, " ".join(w + f" {w}'" if draw.random() < 0.3 else w for w in words), k % 5 == 1))
    return rows


def plain(rows):
    tokens = {k: [*("".join(c.lower() if c.isascii() else c for c in text or "").encode().split()), None] for k, text, _ in rows}
    counts = Counter(t for k, _, held in rows if not held for t in tokens[k])
    n, v = sum(counts.values()), len(counts)
    return {k: (len(t), sum(counts[w] > 0 for w in t), n, sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in t)) for k, t in tokens.items()}


@pytest.mark.parametrize("carried, own", [(100_000, 50), (100, 10), (5, 20)])
def test_counts_and_gain_on_held_out_texts(spark, carried, own):
    rows = [*made_up(), (1000, None, False), (1001, "", True), (1002, "Ünseen words\x1cÄ only", True), (1003, "x1x " * 60_000, True)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3).selectExpr("*", "1 AS key", "2 AS c", "3 AS id")
    found = language_scores(docs, F.col("held"), carried=carried, own=own).collect()
    want = plain(rows)
    assert len(found) == len(rows)
    for r in found:
        assert (r.n_tokens, r.n_known, r.train_tokens) == want[r.doc_id][:3]
        assert r.base_score == pytest.approx(want[r.doc_id][3], rel=1e-9)
    held = [r for r in found if r.held_out and r.doc_id < 1000]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) + 0.05 * sum(r.n_tokens for r in held)


def test_probabilities_add_up_to_one():
    """Over the classes after any context, and over the words of a class with its unknown word."""
    counts = np.arange(1.0, 41)
    model = Model.new(counts)
    before = np.array([[3, 7]] * 40)
    assert np.exp(model.log_probabilities(np.arange(40), before)).sum() == pytest.approx(1, abs=1e-5)
    words = Vocabulary([1, 2, 3, 4], np.array([9.0, 5, 3, 2]), np.array([0, 0, 1, 1]), np.array([0.0, 5] + [0] * (ENDINGS - 2)), np.array([0.0, 2] + [0] * (ENDINGS - 2)), 2)
    shares = 10 ** words.log_shares()
    assert shares[2] + shares[3] + shares[4 + 1] * 0.5 == pytest.approx(1) and shares[0] == shares[1] == 1


def test_contexts_are_normalised_once(monkeypatch):
    """A context seen in an earlier batch costs no exponentials, and its probabilities are those of the whole softmax."""
    draw = np.random.default_rng(1)
    model = Model.new(np.arange(1.0, 41))
    model.all[:] += draw.normal(0, 0.5, model.all.shape).astype(np.float32)
    before, classes = draw.integers(0, 40, (300, 2)), draw.integers(0, 40, 300)
    scores = (model.position[0] * model.context[before[:, 0]] + model.position[1] * model.context[before[:, 1]]) @ model.target.T + model.bias
    want = scores[np.arange(300), classes] - np.log(np.exp(scores).sum(1))
    taken, exp = [], np.exp
    monkeypatch.setattr(np, "exp", lambda x, **more: taken.append(x.size) or exp(x, **more))
    assert model.log_probabilities(classes[:200], before[:200]) == pytest.approx(want[:200], abs=1e-4)
    assert sum(taken) == 40 * len(np.unique(before[:200], axis=0))
    assert model.log_probabilities(classes, before) == pytest.approx(want, abs=1e-4)
    assert sum(taken) == 40 * len(np.unique(before, axis=0))


def test_odd_tables(spark):
    """No rows, nothing to train on, null and repeated ids."""
    assert language_scores(spark.createDataFrame([], SCHEMA), F.col("held")).collect() == []
    alone = language_scores(spark.createDataFrame([(1, "a b", True)], SCHEMA), F.col("held")).first()
    assert (alone.n_tokens, alone.n_known, alone.train_tokens) == (3, 0, 0)
    assert alone.base_score == pytest.approx(0, abs=1e-9) and alone.score < 0
    rows = spark.createDataFrame([(None, "a b", None), (7, "a", False), (7, "a", False), (7, "c", True)], SCHEMA)
    assert sorted((str(r.doc_id), r.n_known) for r in language_scores(rows, F.col("held")).collect()) == [("7", 1), ("7", 2), ("7", 2), ("None", 3)]
