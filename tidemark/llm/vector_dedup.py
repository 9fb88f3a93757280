"""Near-duplicate vectors found with hierarchical navigable small-world graphs.

The vectors of a label are dealt to shards of bounded size. Each shard builds a
graph, every vector queries every shard of its label, and the beam of the search
widens until an audit against exact search passes. Equal vectors enter once.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import join_sized, materialized
from tidemark.llm.components import components

LEAST_COSINE = 0.93
SHARD_VECTORS = 8192
NEIGHBOURS = 16
BEAM = 32
AUDITED_QUERIES = 64
LEAST_RECALL = 0.995


class Graph:
    """A navigable small-world graph over unit vectors, built in batches that double the graph."""

    def __init__(self, vectors: np.ndarray, seed: int = 1):
        self.vectors = vectors
        level = np.random.default_rng(seed).geometric(1 - 1 / NEIGHBOURS, len(vectors)) - 1
        order = np.argsort(-level, kind="stable")
        self.layers: list[tuple[np.ndarray, np.ndarray]] = []
        for at in range(int(level.max(initial=0)), -1, -1):
            nodes = order[:int((level >= at).sum())]
            self.layers.append((nodes, self._linked(nodes)))

    def _linked(self, nodes: np.ndarray) -> np.ndarray:
        """Neighbours, as places in ``nodes``, of each node of a layer; -1 fills up."""
        n, own = len(nodes), self.vectors[nodes]
        links = np.full((n, 2 * NEIGHBOURS), -1, np.int32)
        done = min(n, 64)
        near = own[:done] @ own[:done].T
        np.fill_diagonal(near, -2)
        first = np.argsort(-near, axis=1)[:, :done - 1]
        self._connect(own, links, np.arange(done), first, np.take_along_axis(near, first, 1))
        for again in (False, True):
            while done < n:
                batch = np.arange(done, min(n, 2 * done))
                found, near = search(own, links, own[batch], self._entries(own[batch], nodes[:done]), BEAM)
                self._connect(own, links, batch, found, near)
                done = batch[-1] + 1
            if n > 64 and not again:
                for part in np.array_split(np.arange(n), -(-n // 2048)):
                    found, near = search(own, links, own[part], self._entries(own[part], nodes), BEAM)
                    near[found == part[:, None]] = -2
                    self._connect(own, links, part, found, near)
        return links

    def _entries(self, queries: np.ndarray, inserted: np.ndarray) -> np.ndarray:
        """Places to start from: the best found in the layers above, which come first in every layer."""
        entries = np.zeros((len(queries), 1), np.int64)
        for nodes, links in self.layers:
            found, _ = search(self.vectors[nodes], links, queries, entries, 4)
            entries = np.maximum(found[:, :4], 0)
        return np.minimum(entries, len(inserted) - 1)

    def _connect(self, own, links, nodes, found, near) -> None:
        """Link nodes to a varied choice of the found ones, and those back to them."""
        chosen = varied(own, found, near, NEIGHBOURS)
        before = links[nodes]
        if (before >= 0).any():
            both = np.concatenate([before, chosen], 1)
            links[nodes] = self._best(own, nodes, both)
        else:
            links[nodes, :chosen.shape[1]] = chosen
        source, target = np.repeat(nodes, chosen.shape[1]), chosen.ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.lexsort((-np.einsum("nd,nd->n", own[source], own[target]), target))
        source, target = source[order], target[order]
        goals, starts = np.unique(target, return_index=True)
        place = np.arange(len(target)) - np.repeat(starts, np.diff(np.append(starts, len(target))))
        back = np.full((len(goals), 2 * NEIGHBOURS), -1, np.int32)
        few = place < 2 * NEIGHBOURS
        back[np.searchsorted(goals, target[few]), place[few]] = source[few]
        links[goals] = self._best(own, goals, np.concatenate([links[goals], back], 1))

    @staticmethod
    def _best(own, nodes, options) -> np.ndarray:
        """At most as many of the options as a node may have, varied if there are more."""
        options = np.sort(options, axis=1)
        options[:, 1:][options[:, 1:] == options[:, :-1]] = -1
        options[options == nodes[:, None]] = -1
        near = np.where(options >= 0, np.einsum("nd,nkd->nk", own[nodes], own[options]), -2)
        order = np.argsort(-near, axis=1)
        return varied(own, np.take_along_axis(options, order, 1), np.take_along_axis(near, order, 1), 2 * NEIGHBOURS)

    def find(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest vectors to each query, as (ids, cosines), from the top layer down."""
        entries = np.zeros((len(queries), 1), np.int64)
        for nodes, links in self.layers[:-1]:
            entries = np.maximum(search(self.vectors[nodes], links, queries, entries, 4)[0], 0)
        nodes, links = self.layers[-1]
        return search(self.vectors[nodes], links, queries, entries, beam)


def varied(own: np.ndarray, found: np.ndarray, near: np.ndarray, most: int) -> np.ndarray:
    """Of found nodes, nearest first, those nearer to the query than to any chosen before; others fill what is left."""
    out = np.full((len(found), most), -1, np.int32)
    for part in range(0, len(found), 512):
        ids, close = found[part:part + 512], near[part:part + 512]
        vectors = own[np.maximum(ids, 0)]
        between = np.matmul(vectors, vectors.transpose(0, 2, 1))
        valid = (ids >= 0) & (close > -1.5)
        chosen = np.zeros(ids.shape, bool)
        for k in range(ids.shape[1]):
            chosen[:, k] = valid[:, k] & ~((between[:, k] > close[:, k, None]) & chosen).any(1)
        rank = np.argsort(np.where(chosen, 0, np.where(valid, 1, 2)), axis=1, kind="stable")[:, :most]
        out[part:part + 512, :rank.shape[1]] = np.where(np.take_along_axis(valid, rank, 1), np.take_along_axis(ids, rank, 1), -1)
    return out


def search(own: np.ndarray, links: np.ndarray, queries: np.ndarray, entries: np.ndarray, beam: int, opened: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """Best-first search of all queries side by side; each keeps its ``beam`` nearest nodes."""
    ids, near = np.full((len(queries), beam), -1, np.int64), np.full((len(queries), beam), -2, np.float32)
    step = max(1, (1 << 23) // len(own))
    for part in range(0, len(queries), step):
        q = queries[part:part + step]
        lane = np.arange(len(q))
        seen = np.zeros((len(q), len(own) + 1), bool)
        best, close, open_ = ids[part:part + step], near[part:part + step], np.zeros((len(q), beam), bool)
        new = entries[part:part + step]
        while len(lane):
            new = np.sort(new, axis=1)
            new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
            new[seen[lane[:, None], new]] = -1
            seen[lane[:, None], new] = True
            seen[:, -1] = False
            cosines = np.where(new >= 0, np.matmul(own[new], q[lane][:, :, None])[:, :, 0], -2)
            every, far = np.concatenate([best[lane], new], 1), np.concatenate([close[lane], cosines], 1)
            order = np.argsort(-far, axis=1, kind="stable")[:, :beam]
            best[lane], close[lane] = np.take_along_axis(every, order, 1), np.take_along_axis(far, order, 1)
            waiting = np.take_along_axis(np.concatenate([open_[lane], new >= 0], 1), order, 1)
            chosen = np.argsort(~waiting, axis=1, kind="stable")[:, :opened]
            active = np.take_along_axis(waiting, chosen, 1)
            nodes = np.where(active, np.take_along_axis(best[lane], chosen, 1), -1)
            np.put_along_axis(waiting, chosen, False, 1)
            open_[lane] = waiting
            going = active.any(1)
            lane, nodes = lane[going], nodes[going]
            new = np.where(nodes[:, :, None] >= 0, links[nodes], -1).reshape(len(lane), links.shape[1] * nodes.shape[1]).astype(np.int64)
    return ids, near


def linked(graph: Graph, vectors: np.ndarray, queries: np.ndarray, least: float = LEAST_COSINE) -> tuple[np.ndarray, np.ndarray]:
    """(query, vector) pairs with at least the cosine ``least``, in double precision.

    A query whose whole beam is links searches again with a wider one. Some
    queries are compared with all vectors as well; if too few of their links were
    found, all queries start over with a wider beam.
    """
    nodes, exact, queries = graph.layers[-1][0], queries, queries.astype(np.float32)
    audited = np.linspace(0, len(queries) - 1, min(AUDITED_QUERIES, len(queries))).astype(int)
    truth = int((exact[audited] @ vectors.T >= least).sum())
    beam = BEAM
    while True:
        rows, columns, left, width = [], [], np.arange(len(queries)), beam
        while len(left):
            found, near = graph.find(queries[left], min(width, len(nodes)))
            full = (near[:, -1] >= least - 1e-4) & (width < len(nodes))
            row, place = np.nonzero((near >= least - 1e-4) & ~full[:, None])
            rows.append(left[row])
            columns.append(nodes[found[row, place]])
            left, width = left[full], width * 4
        rows, columns = np.concatenate(rows), np.concatenate(columns)
        sure = np.concatenate([np.einsum("nd,nd->n", exact[r], vectors[c]) >= least for r, c in
                               zip(np.array_split(rows, 1 + len(rows) // 100_000), np.array_split(columns, 1 + len(rows) // 100_000), strict=True)])
        rows, columns = rows[sure], columns[sure]
        if beam >= len(nodes) or np.isin(rows, audited).sum() >= LEAST_RECALL * truth:
            return rows, columns
        beam *= 4


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from each id to the least id it is connected to, in place of all pairs."""
    ids, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b, root = ends[:len(a)], ends[len(a):], np.arange(len(ids))
    while True:
        least = np.minimum(root[a], root[b])
        before = root.copy()
        for end in (a, b):
            np.minimum.at(root, before[end], least)
            np.minimum.at(root, end, least)
        root = root[root]
        if (root == before).all():
            return ids, ids[root]


def near_vectors(vectors: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """Count each vector's links and find its group.

    ``vectors`` has vec_id, embedding and label. Only vectors of the same label and
    length are compared. Vectors that are null, zero or hold null or non-finite
    components, or have no label, link with nothing. Returns (vec_id, n_links,
    component_id) for each row.
    """
    rows = vectors.select("vec_id", "label", "embedding")
    sound = F.col("label").isNotNull() & F.coalesce(
        F.exists("embedding", lambda x: x != 0) & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)), F.lit(False))
    good = rows.where(sound)
    distinct = materialized(good.groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("n")))
    sizes = materialized(distinct.groupBy("label", F.size("embedding").alias("width")).agg(F.ceil(F.count(F.lit(1)) / SHARD_VECTORS).alias("shards")))
    dealt = join_sized(distinct.withColumn("width", F.size("embedding")), sizes, ["label", "width"], "inner", 64)
    key = ["label", "width", "shard"]

    def build(table: pa.Table) -> pa.Table:
        data = table.column("embedding").combine_chunks().flatten().to_numpy().astype(np.float64).reshape(len(table), -1)
        data /= np.abs(data).max(1, keepdims=True)
        data /= np.linalg.norm(data, axis=1, keepdims=True)
        held = (table.column("id").to_numpy(), table.column("n").to_numpy(), data, Graph(data.astype(np.float32)).layers)
        return pa.table({**{k: table.column(k)[:1] for k in key}, "held": pa.array([pickle.dumps(held)], pa.binary())})

    kinds = ", ".join(f"{k} {t}" for k, t in dealt.withColumn("shard", F.lit(0).cast("long")).select(*key).dtypes)
    shards = materialized(dealt.withColumn("shard", F.pmod(F.xxhash64("id"), "shards")).groupBy(*key).applyInArrow(build, f"{kinds}, held binary"))

    def query(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ours, theirs in zip(batch.column(0), batch.column(1), strict=True):
                ids, _, queries, _ = pickle.loads(ours.as_py())
                other_ids, copies, data, layers = pickle.loads(theirs.as_py())
                graph = Graph.__new__(Graph)
                graph.vectors, graph.layers = data.astype(np.float32), layers
                a, b = linked(graph, data, queries, least)
                other = ids[a] != other_ids[b]
                a, b = a[other], b[other]
                links = np.bincount(a, copies[b], len(ids)).astype(np.int64)
                nodes, roots = forest(ids[a], other_ids[b])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([ids, nodes])), pa.array(np.concatenate([links, np.zeros(len(nodes), np.int64)])),
                     pa.array(np.concatenate([ids, roots]))], ["id", "links", "root"])

    pairs = shards.select("label", "width", F.col("held").alias("ours"), F.col("shard").alias("x")).join(
        shards.select("label", "width", F.col("held").alias("theirs"), F.col("shard").alias("y")), ["label", "width"])
    found = materialized(pairs.repartition("label", "width", "x", "y").select("ours", "theirs").mapInArrow(query, "id long, links long, root long"))
    placed = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    facts = distinct.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id").join(placed, F.col("id") == F.col("node"), "left").select(
        "label", "embedding", (F.col("links") + F.col("n") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    width = (sizes.agg(F.max("width")).first()[0] or 0) * 8 + 64
    return join_sized(rows, materialized(facts), ["label", "embedding"], "left", width).select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
