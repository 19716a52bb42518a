"""Approximate nearest neighbours by cosine, from a pruned graph over every shard of the vectors.

Each vector is a node with a bounded number of edges. New edges come from a
greedy walk through the graph towards the vector; of the nodes it meets, one is
kept unless a kept one is clearly nearer to it than the vector is. So edges
point in many directions and a short walk reaches any part of the shard.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsift.sources.tables import read_table

SHARD_ROWS = 4096
EDGES = 32
BEAM = 64
# A node is dropped if a kept one is this much nearer to it than the vector is.
SLACK = 1.2
BATCH = 256


class Graph:
    """A search graph over the rows of ``vectors``, which must have length 1."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors.astype(np.float32)
        count = len(vectors)
        random = np.random.default_rng(1)
        self.edges = random.integers(0, count, (count, EDGES))
        self.entry = int(np.argmax(self.vectors @ self.vectors.mean(0)))
        for first in range(0, count, BATCH):
            nodes = np.arange(first, min(first + BATCH, count))
            met = self.search(self.vectors[nodes])[0]
            self.edges[nodes] = self._pruned(nodes, np.hstack([met, self.edges[nodes]]))
            self._link_back(nodes)

    def _link_back(self, nodes: np.ndarray) -> None:
        """Offer every node to those that it points at."""
        to, source = self.edges[nodes].ravel(), np.repeat(nodes, EDGES)
        to, source = to[to >= 0], source[to >= 0]
        order = np.argsort(to, kind="stable")
        to, source = to[order], source[order]
        targets, first, counts = np.unique(to, return_index=True, return_counts=True)
        offered = np.full((len(targets), counts.max(initial=0)), -1)
        offered[np.repeat(np.arange(len(targets)), counts), np.arange(len(to)) - np.repeat(first, counts)] = source
        for at in range(0, len(targets), BATCH):
            some = targets[at : at + BATCH]
            width = counts[at : at + BATCH].max()
            self.edges[some] = self._pruned(some, np.hstack([offered[at : at + BATCH, :width], self.edges[some]]))

    def _pruned(self, nodes: np.ndarray, others: np.ndarray) -> np.ndarray:
        """At most ``EDGES`` of the candidates in each row, the nearest of every direction; -1 fills up."""
        others = np.sort(others, 1)
        unusable = (others < 0) | (others == nodes[:, None])
        unusable[:, 1:] |= others[:, 1:] == others[:, :-1]
        found = self.vectors[others]
        away = np.where(unusable, np.inf, 1 - np.einsum("nkd,nd->nk", found, self.vectors[nodes]))
        order = np.argsort(away, 1)
        away, others = np.take_along_axis(away, order, 1), np.take_along_axis(others, order, 1)
        found = self.vectors[others]
        apart = 1 - found @ found.transpose(0, 2, 1)
        kept, rows = np.full((len(nodes), EDGES), -1), np.arange(len(nodes))
        for edge in range(EDGES):
            best = np.isfinite(away).argmax(1)
            some = np.isfinite(away[rows, best])
            if not some.any():
                break
            kept[some, edge] = others[rows, best][some]
            near = SLACK * apart[rows, best] <= away
            near[rows, best] = True
            away[near] = np.inf
        return kept

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ``BEAM`` nearest nodes that walks towards the queries meet, and their cosines; -1 fills up."""
        queries = queries.astype(np.float32)
        rows = np.arange(len(queries))
        nodes = np.full((len(queries), BEAM), -1)
        near = np.full((len(queries), BEAM), -np.inf, np.float32)
        walked = np.ones((len(queries), BEAM), bool)
        nodes[:, 0], near[:, 0], walked[:, 0] = self.entry, queries @ self.vectors[self.entry], False
        active = rows
        while len(active):
            best = (~walked[active]).argmax(1)
            walked[active, best] = True
            new = np.sort(self.edges[nodes[active, best]], 1)
            known = (new < 0) | (new[:, :, None] == nodes[active][:, None, :]).any(2)
            known[:, 1:] |= new[:, 1:] == new[:, :-1]
            close = np.where(known, -np.inf, np.einsum("nkd,nd->nk", self.vectors[new], queries[active]))
            close = np.hstack([near[active], close])
            order = np.argsort(-close, 1, kind="stable")[:, :BEAM]
            near[active] = np.take_along_axis(close, order, 1)
            nodes[active] = np.take_along_axis(np.hstack([nodes[active], new]), order, 1)
            walked[active] = np.take_along_axis(np.hstack([walked[active], known]), order, 1)
            active = active[~walked[active].all(1)]
        return np.where(np.isfinite(near), nodes, -1), near


class Shard:
    """Vectors with ids; equal vectors are one node of the graph."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.vectors, node = np.unique(vectors, axis=0, return_inverse=True)
        order = np.lexsort((ids, node))
        self.ids = np.split(ids[order], np.cumsum(np.bincount(node))[:-1])
        self.lengths = np.sqrt((self.vectors**2).sum(1))
        self.graph = Graph(self.vectors / self.lengths[:, None])

    def nearest(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple]:
        """``(query id, id, cosine)`` of up to ``k`` others for each query."""
        lengths = np.sqrt((queries**2).sum(1))
        for first in range(0, len(queries), BATCH):
            nodes, _ = self.graph.search(queries[first : first + BATCH] / lengths[first : first + BATCH, None])
            for row, own in enumerate(nodes, first):
                own = own[own >= 0]
                cosines = (self.vectors[own] * queries[row]).sum(1) / (self.lengths[own] * lengths[row])
                found = [(-c, i) for c, n in zip(cosines.tolist(), own) for i in self.ids[n].tolist() if i != query_ids[row]]
                yield from ((query_ids[row], i, -c) for c, i in sorted(found)[:k])


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, no null or non-finite part, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """For every query its ``k`` nearest vectors by cosine, its own row left out.

    Returns ``query_id, rank`` (from 1), the id and ``score``, ties in order of
    the id. All vectors are indexed, in shards of about 4096, and every query
    searches every shard. A shard's vectors and then its queries stream through
    one task, so memory is bounded by the shard.

    Null, zero and non-finite vectors, those with null parts and rows without
    an id take no part. Vectors are compared with those of their own length. Of
    equal vectors, only the ``k`` + 1 smallest ids can be in a result, so only
    these are indexed. An empty table gives an empty result.
    """
    kind = vectors.schema[id_column].dataType.simpleString()

    def chosen(rows: DataFrame) -> DataFrame:
        vector = F.col(vector_column).cast("array<double>")
        some = rows.select(F.col(id_column).alias("id"), vector.alias("vector"))
        return some.filter(F.col("id").isNotNull() & usable(F.col("vector")))

    among_equal = Window.partitionBy("vector").orderBy("id")
    base = chosen(vectors)
    shards = max(1, math.ceil(base.count() / SHARD_ROWS))
    base = base.withColumn("copy", F.row_number().over(among_equal)).filter(F.col("copy") <= k + 1).drop("copy")
    placed = base.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int")).withColumn("asks", F.lit(0))
    asking = chosen(queries).withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, shard = None, [], None
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.stack([batch[name].to_numpy() for name in ("size", "shard", "asks")], 1)
            edges = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1).tolist(), len(keys)]
            for first, last in zip(edges, edges[1:]):
                size, number, asks = keys[first].tolist()
                if (size, number) != current:
                    current, held, shard = (size, number), [], None
                part = batch.slice(first, last - first)
                ids, values = part["id"].to_numpy(), part["vector"].flatten().to_numpy().reshape(-1, size)
                if not asks:
                    held.append((ids, values))
                    continue
                if held:
                    shard, held = Shard(*(np.concatenate(x) for x in zip(*held))), []
                if shard and (found := list(shard.nearest(ids, values, k))):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x, t) for x, t in zip(zip(*found), (part["id"].type, part["id"].type, pa.float64()))],
                        ["query_id", "id", "score"],
                    )

    found = (
        placed.union(asking.withColumn("asks", F.lit(1)))
        .withColumn("size", F.size("vector"))
        .repartition("size", "shard")
        .sortWithinPartitions("size", "shard", "asks", "id")
        .mapInArrow(run, f"query_id {kind}, id {kind}, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_column), "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest rows of ``embeddings`` for every row whose id is divisible by 50."""
    vectors = read_table(spark, tables_dir, "embeddings", "vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 50 = 0"))
