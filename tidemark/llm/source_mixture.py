"""Mixing sources to target weights by iterative proportional fitting.

Tokens are counted by source, language and topic. Raking scales the cells of
that table until its totals meet the targets of all three; a document is then
sampled with the probability of its cell.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import small_enough, text_bytes

TOPICS = 8
KEYWORD_LETTERS = 7
EVENNESS = 0.7
KEPT_TOKENS = 0.8


def described(text: bytes) -> tuple[int, int]:
    """Number of words, and the topic: a group of keywords, told by the most frequent long word (0 if none)."""
    words = text.lower().split()
    long = Counter(w for w in words if len(w) >= KEYWORD_LETTERS)
    if not long:
        return len(words), 0
    most = max(long.values())
    return len(words), xxhash.xxh32_intdigest(min(w for w, n in long.items() if n == most)) % TOPICS


def raked(tokens: np.ndarray, cells: np.ndarray, targets: list[np.ndarray], tolerance: float = 1e-6, most_rounds: int = 500) -> np.ndarray:
    """Scale ``tokens`` until the totals over each dimension of ``cells`` have the shares in ``targets``.

    ``cells`` holds a category number per cell and dimension. If empty cells rule
    out some target, the last round's fit is returned.
    """
    fit = tokens / tokens.sum()
    for _ in range(most_rounds):
        worst = 0.0
        for d, target in enumerate(targets):
            total = np.bincount(cells[:, d], fit, len(target))
            factor = np.divide(target, total, out=np.zeros(len(target)), where=total > 0)
            worst = max(worst, np.abs(total - target).max())
            fit = fit * factor[cells[:, d]]
        if worst < tolerance:
            break
    return fit * tokens.sum()


def probabilities(tokens: np.ndarray, fit: np.ndarray, kept: float) -> np.ndarray:
    """Sampling probability per cell, in proportion to fit / tokens, so that a share ``kept`` of the tokens is expected.

    Cells whose probability would pass 1 are taken whole, and the others make up for it.
    """
    weight = fit / tokens
    low, high = 0.0, 1 / weight[weight > 0].min()
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if (tokens * np.minimum(1, middle * weight)).sum() < kept * tokens.sum() else (low, middle)
    return np.minimum(1, high * weight)


def target_shares(names: np.ndarray, present: np.ndarray, wanted: dict[str, float]) -> np.ndarray:
    """Target share of each category, given the ``present`` ones.

    A category that ``wanted`` doesn't list keeps its present share; the listed ones
    divide the rest in their proportions. Only a listed 0 leaves a category out.
    """
    listed = np.isin(names, list(wanted))
    share = np.array([wanted.get(n, 0.0) for n in names])
    if share.sum():
        share *= present[listed].sum() / share.sum()
    share = np.where(listed, share, present)
    if not share.sum():
        raise ValueError("the targets leave out every category")
    return share


def sampled_mixture(docs: DataFrame, targets: dict[str, dict[str, float]] | None = None, evenness: float = EVENNESS,
                    kept: float = KEPT_TOKENS, seed: int = 11, into: str = "mixture") -> DataFrame:
    """Sample documents so that the shares of sources, languages and topics approach their targets.

    ``targets`` maps source, lang or topic to the wanted share of tokens for each
    category, as ``target_shares`` says; for a dimension without targets each category's wanted share is its
    present one to the power ``evenness``, which lifts small ones. The sample keeps
    about the share ``kept`` of all tokens. Counts cover all documents, and every
    category is weighed on its own, however many there are.

    If ``docs`` has a column ``topic``, it gives the topics; else they are groups of keywords.
    Adds a struct column with ``n_tokens``, ``topic``, ``weight`` (fitted over
    counted tokens of the cell) and ``probability``. Null categories form one of
    their own. A document without words has no tokens to weigh and stays. Whether a
    document is drawn depends on its text and id only, so reruns agree.
    """
    @F.arrow_udf("struct<n_tokens:bigint,topic:string>")
    def facts(texts: pa.Array) -> pa.Array:
        found = [described(t) for t in text_bytes(texts)]
        return pa.StructArray.from_arrays([pa.array([n for n, _ in found], pa.int64()), pa.array([str(t) for _, t in found], pa.string())],
                                          ["n_tokens", "topic"])

    names = ["source", "lang", "topic"]
    rows = docs.withColumn("__facts", facts.asNondeterministic()("text"))
    topic = F.coalesce(F.col("topic").cast("string"), F.lit("")) if "topic" in docs.columns else F.col("__facts.topic")
    category = {"source": F.coalesce("source", F.lit("")), "lang": F.coalesce("lang", F.lit("")), "topic": topic}
    table = rows.groupBy(*(category[n].alias(n) for n in names)).agg(F.sum("__facts.n_tokens").alias("tokens")).where("tokens > 0").toPandas()
    if table.empty:
        weights = np.empty(0), np.empty(0)
    else:
        cells, shares = np.empty((len(table), 3), np.int64), []
        tokens = table["tokens"].to_numpy(float)
        for d, n in enumerate(names):
            values, cells[:, d] = np.unique(table[n].to_numpy(str), return_inverse=True)
            share = np.bincount(cells[:, d], tokens)
            share = target_shares(values, share, targets[n]) if targets and n in targets else share ** evenness
            shares.append(share / share.sum())
        fit = raked(tokens, cells, shares)
        weights = fit / tokens, probabilities(tokens, fit, kept)
    found = docs.sparkSession.createDataFrame(
        [(*row, float(w), float(p)) for row, w, p in zip(table[names].itertuples(index=False), *weights, strict=True)],
        "__source string, __lang string, __topic string, __weight double, __probability double")
    on = [category[n] == F.col(f"__{n}") for n in names]
    chance = F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    return (rows.join(F.broadcast(found) if small_enough(found, 160) else found, on, "left")
            .where((F.col("__facts.n_tokens") == 0) | (chance < F.col("__probability")))
            .withColumn(into, F.struct("__facts.n_tokens", topic.alias("topic"), F.col("__weight").alias("weight"), F.col("__probability").alias("probability")))
            .select(*(c for c in docs.columns if c != into), into))
