"""Top collocations against a plain count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from tidemark.llm.collocations import collocations

SCHEMA = "doc_id long, text string, lang string"


def plain(rows, least, most_words, places):
    """The definition, written out: count everything, then score, drop and rank."""
    pieces = defaultdict(list)
    for _, text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        pieces[lang if lang is not None else "und"] += [re.findall(r"[^ \t]+", p) for p in re.split(r"[.,;:!?\n\v\f\r]", lowered)]
    out = []
    for lang, found in pieces.items():
        f = Counter(tuple(p[i:i + k]) for p in found for k in range(1, most_words + 1) for i in range(len(p) - k + 1))
        n = sum(map(len, found))
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:i + k] for p, a in candidates.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if f[p[i:i + k]] <= a}
        scored = []
        for p, a in candidates.items():
            if p not in inside:
                score, _, left, right = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:places], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(out)


def made_up(seed, docs=150):
    """Made-up texts with repeated passages, so that phrases of all lengths occur."""
    draw = random.Random(seed)
    words = [f"{c}{d}" for c in "abcdefgh" for d in ("", "x", "é", "Z", "1")]
    passages = [" ".join(draw.choices(words, k=draw.randint(2, 9))) for _ in range(12)]
    rows = []
    for k in range(docs):
        parts = [draw.choice(passages) if draw.random() < 0.3 else draw.choices(words, range(len(words), 0, -1))[0] for _ in range(60)]
        text = "".join(p + draw.choice([" ", "  ", "\t", ", ", ".\n", " "]) for p in parts)
        rows.append((k, text, draw.choice(["en", "de", None, ""])))
    return rows


@pytest.mark.parametrize("least, most_words, places", [(3, 5, 10), (5, 5, 40), (4, 3, 10_000), (2, 2, 5), (30, 4, 3)])
def test_same_as_counting_everything(spark, least, most_words, places):
    rows = made_up(least)
    found = collocations(spark.createDataFrame(rows, SCHEMA).repartition(5), least=least, most_words=most_words, places=places)
    assert sorted(map(tuple, found.collect())) == plain(rows, least, most_words, places)


def test_odd_rows(spark):
    """Null and empty texts, one word only, repeats of a phrase in itself, a very long text, clashing column names."""
    rows = [(1, None, "en"), (2, "", None), (3, "one", "en"), (4, "a a a a a a a. A a", "en"), (None, "b c " * 50_000, None), (4, "?!?", "en"),
            (5, "\x00 \x1c \x00 \x1c \x00 \x1c", "x")]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS key", "2 AS f", "3 AS n", "'z' AS codes")
    assert sorted(map(tuple, collocations(docs, least=2).collect())) == plain(rows, 2, 5, 2000)


def test_each_text_is_read_once(spark):
    """Texts are the dearest thing to read, so the search must not go back to them."""
    read, rows = spark.sparkContext.accumulator(0), made_up(3)

    def noted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    docs = spark.createDataFrame(rows, SCHEMA).mapInArrow(noted, SCHEMA)
    assert sorted(map(tuple, collocations(docs, least=3, places=10).collect())) == plain(rows, 3, 5, 10)
    assert read.value == len(rows)


def test_nothing_to_rank(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).collect() == []
    assert collocations(spark.createDataFrame([(1, "a b c", "en")], SCHEMA)).collect() == []
    once = spark.createDataFrame([(1, "a. a. b. b.", "en")], SCHEMA)
    assert collocations(once, least=2).collect() == []
