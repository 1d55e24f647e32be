"""Approximate nearest neighbours by inner product, on robust-pruned graphs.

The distinct vectors are dealt into shards. Each shard is a directed graph that grows in batches: a greedy
search in the graph so far proposes neighbours for every new vector, and pruning drops those that lie much
closer to a neighbour already kept, so edges lead in different directions. Queries run through every shard in
blocks by beam search, and the best results of all shards are merged.

Graphs work on distances. One more coordinate gives all vectors of a shard the same length, which makes the
nearest vectors those with the largest inner product.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import cut_lineage

SHARD_VECTORS = 20_000
BLOCK_QUERIES = 1_000


@dataclass
class Graph:
    """``links[i]``: the neighbours of vector i, filled up with -1."""

    vectors: np.ndarray
    links: np.ndarray
    entries: np.ndarray

    def search(self, queries: np.ndarray, beam: int, width: int = 4) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest vectors found for each query, nearest first, and their squared distances; -1 fills up."""
        n = len(queries)
        rows = np.arange(n)[:, None]
        norms = (self.vectors**2).sum(axis=1)
        ids = np.full((n, beam), -1)
        far = np.full((n, beam), np.inf, np.float32)
        open_ = np.zeros((n, beam), bool)
        seen = np.zeros((n, len(self.vectors) + 1), bool)  # the last column takes the -1 entries
        seen[:, -1] = True
        start = self.entries[:beam]
        ids[:, : len(start)], open_[:, : len(start)], seen[:, start] = start, True, True
        far[:, : len(start)] = norms[start] - 2 * queries @ self.vectors[start].T
        active = np.arange(n)
        while len(active):
            near = np.where(open_[active], far[active], np.inf)
            pick = np.argsort(near, axis=1)[:, :width]
            real = np.isfinite(np.take_along_axis(near, pick, axis=1))
            open_[active[:, None], pick] = False
            found = np.where(real[:, :, None], self.links[ids[active[:, None], pick]], -1).reshape(len(active), -1)
            found = np.where(seen[active[:, None], found], -1, found)
            found.sort(axis=1)
            found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
            seen[active[:, None], found] = True
            at, column = np.nonzero(found >= 0)
            hit = found[at, column]
            away = np.full(found.shape, np.inf, np.float32)
            away[at, column] = norms[hit] - 2 * np.einsum("ij,ij->i", self.vectors[hit], queries[active[at]])
            every = np.concatenate([far[active], away], axis=1)
            best = np.argpartition(every, beam - 1, axis=1)[:, :beam]
            far[active] = np.take_along_axis(every, best, axis=1)
            ids[active] = np.take_along_axis(np.concatenate([ids[active], found], axis=1), best, axis=1)
            open_[active] = np.take_along_axis(np.concatenate([open_[active], found >= 0], axis=1), best, axis=1)
            active = active[open_[active].any(axis=1)]
        order = np.argsort(far, axis=1)
        return np.where(np.isfinite(far[rows, order]), ids[rows, order], -1), far[rows, order] + (queries**2).sum(axis=1)[:, None]

    def prune(self, of: np.ndarray, candidates: np.ndarray, relax: float) -> np.ndarray:
        """Keep up to a node's number of links: the nearest, without those ``relax`` times closer to one kept before."""
        degree = self.links.shape[1]
        vectors = self.vectors[candidates]
        away = ((vectors - self.vectors[of][:, None]) ** 2).sum(axis=2)
        away[(candidates < 0) | (candidates == of[:, None])] = np.inf
        order = np.argsort(away, axis=1)
        away, candidates = np.take_along_axis(away, order, axis=1), np.take_along_axis(candidates, order, axis=1)
        vectors = np.take_along_axis(vectors, order[:, :, None], axis=1)
        norms = (vectors**2).sum(axis=2)
        between = norms[:, :, None] + norms[:, None, :] - 2 * vectors @ vectors.transpose(0, 2, 1)
        kept, alive, rows = np.full((len(of), degree), -1), np.isfinite(away), np.arange(len(of))
        for k in range(degree):
            first = alive.argmax(axis=1)
            some = alive[rows, first]
            if not some.any():
                break
            kept[some, k] = candidates[rows[some], first[some]]
            alive[rows, first] = False
            alive &= ~(some[:, None] & (relax * between[rows, first] <= away))
        return kept


def build_graph(vectors: np.ndarray, degree: int = 32, beam: int = 64, relax: float = 1.3, batch: int = 500, entries: int = 32, seed: int = 7) -> Graph:
    """Insert all vectors in random order; ``relax`` is the square of the usual distance factor.

    Searches start from the first ``entries`` vectors, so that clusters far from each other are all reached.
    """
    n = len(vectors)
    order = np.random.default_rng(seed).permutation(n)
    graph = Graph(vectors, np.full((n, degree), -1), order[:entries])
    at = min(n, entries)
    graph.links[order[:at]] = graph.prune(order[:at], np.tile(order[:at], (at, 1)), relax)
    while at < n:
        new = order[at : at + min(batch, at)]
        at += len(new)
        proposed, _ = graph.search(vectors[new], beam)
        graph.links[new] = graph.prune(new, proposed, relax)
        source, column = np.nonzero(graph.links[new] >= 0)
        to, back = graph.links[new][source, column], new[source]
        away = ((vectors[to] - vectors[back]) ** 2).sum(axis=1)
        sort = np.lexsort((away, to))
        to, back = to[sort], back[sort]
        nodes, first, count = np.unique(to, return_index=True, return_counts=True)
        rank = np.arange(len(to)) - np.repeat(first, count)
        more = np.full((len(nodes), degree), -1)
        near = rank < degree
        more[np.repeat(np.arange(len(nodes)), count)[near], rank[near]] = back[near]
        joined = np.concatenate([graph.links[nodes], more], axis=1)
        full = (joined >= 0).sum(axis=1) > degree
        graph.links[nodes[~full]] = -np.sort(-joined[~full], axis=1)[:, :degree]
        for part in np.array_split(np.flatnonzero(full), max(1, full.sum() // 1000)):
            if len(part):
                graph.links[nodes[part]] = graph.prune(nodes[part], joined[part], relax)
    return graph


def _matrix(column: pa.ChunkedArray, dtype: type = np.float64) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(column), -1)


def _build(table: pa.Table) -> pa.Table:
    """A shard's graph as one row."""
    vectors = _matrix(table.column("vector"))
    norms = (vectors**2).sum(axis=1)
    level = np.concatenate([vectors, np.sqrt(np.maximum(norms.max() - norms, 0))[:, None]], axis=1).astype(np.float32)
    graph = build_graph(level)
    ids = table.column("ids").combine_chunks()
    return pa.table({
        "length": table.column("length")[:1], "shard": table.column("shard")[:1], "entries": pa.array([graph.entries.tolist()], pa.list_(pa.int64())), "size": pa.array([len(vectors)]),
        "links": pa.array([graph.links.astype(np.int32).tobytes()], pa.binary()), "level": pa.array([level.tobytes()], pa.binary()),
        "vectors": pa.array([vectors.tobytes()], pa.binary()), "ids": pa.array([ids.flatten().to_pylist()], pa.list_(pa.int64())),
        "copies": pa.array([np.diff(np.asarray(ids.offsets)).tolist()], pa.list_(pa.int64())),
    })


def _find(keep: int, beam: int):
    """The best ``keep`` rows of a shard for every query of a block, scored on the original vectors."""

    def run(graphs: pa.Table, block: pa.Table) -> pa.Table:
        points, asked, found, scores = [], [], [], []
        if graphs.num_rows and block.num_rows:
            row = {c: graphs.column(c)[0].as_py() for c in graphs.column_names}
            array = lambda c, t: np.frombuffer(row[c], t).reshape(row["size"], -1)
            vectors, ids, ends = array("vectors", np.float64), np.array(row["ids"]), np.cumsum([0, *row["copies"]])
            graph = Graph(array("level", np.float32), array("links", np.int32), np.array(row["entries"]))
            queries, names = _matrix(block.column("vector")), block.column("point").to_numpy()
            level = np.concatenate([queries, np.zeros((len(queries), 1))], axis=1).astype(np.float32)
            near, _ = graph.search(level, max(beam, keep))
            for i, own in enumerate(near):
                own = own[own >= 0]
                score = (vectors[own] * queries[i]).sum(axis=1)
                each = ends[own + 1] - ends[own]
                copies = np.concatenate([ids[ends[j] : ends[j + 1]] for j in own])
                score = np.repeat(score, each)
                best = np.lexsort((copies, -score))[:keep]
                asked.append(np.full(len(best), names[i]))
                found.append(copies[best])
                scores.append(score[best])
            points = np.concatenate(asked)
        join = lambda x, t: pa.array(np.concatenate(x) if x else [], t)
        return pa.table({"point": pa.array(points, pa.int64()), "vec_id": join(found, pa.int64()), "score": join(scores, pa.float64())})

    return run


def nearest_vectors(vectors: DataFrame, queries: Column, k: int = 20, beam: int = 160) -> DataFrame:
    """The ``k`` rows with the largest inner product to each row that ``queries`` selects, itself excepted.

    ``vectors`` has (vec_id, embedding). Returns (query_id, rank, vec_id, score), nearest first, ties to the
    smaller vec_id. Rows whose vector is null, zero or has null, infinite or undefined components, or whose id
    is null, take no part. Vectors are compared with those of the same length only.
    Equal vectors are indexed once, with the ids that any result can need.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), queries.alias("asks")).filter(usable & F.col("vec_id").isNotNull())
    rows = rows.withColumn("embedding", F.transform("embedding", lambda x: x + F.lit(0.0)))  # one zero, not two
    few = Window.partitionBy("embedding").orderBy("vec_id")
    points = cut_lineage(
        rows.select("vec_id", "embedding").distinct().withColumn("nth", F.row_number().over(few)).filter(F.col("nth") <= k + 1)
        .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
        .select(F.col("embedding").alias("vector"), "ids", F.col("ids")[0].alias("point"), F.size("embedding").alias("length"))
    )
    shards = points.count() // SHARD_VECTORS + 1
    graphs = points.withColumn("shard", F.pmod(F.xxhash64("point"), F.lit(shards))).groupBy("length", "shard").applyInArrow(
        _build, "length int, shard long, entries array<long>, size long, links binary, level binary, vectors binary, ids array<long>, copies array<long>"
    )
    asking = cut_lineage(rows.filter("asks").select("vec_id", "embedding").distinct().join(points.select(F.col("vector").alias("embedding"), "point"), "embedding").select("vec_id", "point"))
    asked = points.select("point", "vector", "length").join(asking.select("point").distinct(), "point")
    blocks = asking.count() // BLOCK_QUERIES + 1
    numbers = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("point", F.lit(1)), F.lit(blocks))).withColumn("of", numbers(shards))
    graphs = cut_lineage(graphs).withColumn("for", numbers(blocks))
    found = graphs.groupBy("length", "shard", "for").cogroup(asked.groupBy("length", "of", "block")).applyInArrow(_find(k + 1, beam), "point long, vec_id long, score double")
    order = (F.desc("score"), "vec_id")
    best = found.withColumn("rank", F.row_number().over(Window.partitionBy("point").orderBy(*order))).filter(F.col("rank") <= k + 1).drop("rank")
    results = asking.withColumnRenamed("vec_id", "query_id").join(best, "point").filter("query_id <> vec_id")
    return (
        results.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*order))).filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
