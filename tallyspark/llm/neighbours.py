"""Approximate nearest neighbours with a learned partition of the vectors."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyspark.llm.samples import sample_by_hash
from tallyspark.llm.storage import stage

RESULT = "query_id long, vec_id long, score double"


@dataclass
class Router:
    """A small network that gives the parts of the space in which a vector's neighbours may lie."""

    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray
    scale: float
    probes: int = 1

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        return np.maximum(vectors / self.scale @ self.hidden + self.hidden_bias, 0) @ self.out + self.out_bias


def neighbour_graph(vectors: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` nearest other rows of each row."""
    out, norms = [], (vectors**2).sum(1)
    for at in range(0, len(vectors), 100):
        block = vectors[at : at + 100]
        near = norms - 2 * block @ vectors.T
        near[np.arange(len(block)), at + np.arange(len(block))] = np.inf
        out.append(np.argpartition(near, k - 1, axis=1)[:, :k].copy())
    return np.concatenate(out)


def balanced_parts(graph: np.ndarray, depth: int, seed: int = 3) -> np.ndarray:
    """Halve a neighbour graph ``depth`` times, each time into equal parts with few links between them.

    The cut follows the slowest smooth wave over the links (the second eigenvector of
    the random walk), at its median.
    """
    n, k = graph.shape
    part, random = np.zeros(n, int), np.random.default_rng(seed)
    a, b = np.repeat(np.arange(n), k), graph.ravel()
    for _ in range(depth):
        inside = part[a] == part[b]
        x, y = np.concatenate([a[inside], b[inside]]), np.concatenate([b[inside], a[inside]])
        degree = np.bincount(x, minlength=n) + 1.0
        mass = np.bincount(part, degree)
        wave = random.standard_normal(n)
        for _ in range(150):
            wave -= (np.bincount(part, wave * degree) / mass)[part]
            wave = (wave + (np.bincount(x, wave[y], minlength=n) + wave) / degree) / 2
            wave /= np.sqrt(np.bincount(part, wave**2) / np.bincount(part))[part] + 1e-300
        order = np.lexsort((wave, part))
        sizes = np.bincount(part)
        rank = np.empty(n, int)
        rank[order] = np.arange(n) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        part = 2 * part + (rank >= (sizes[part] + 1) // 2)
    return part


def fit_router(vectors: np.ndarray, graph: np.ndarray, part: np.ndarray, recall: float, width: int = 128, seed: int = 5) -> Router:
    """Train a network to predict the parts of a vector's neighbours; probe as many as ``recall`` needs."""
    random, (n, dims), parts = np.random.default_rng(seed), vectors.shape, int(part.max()) + 1
    target = np.zeros((n, parts))
    np.add.at(target, (np.arange(n)[:, None], part[graph]), 1 / graph.shape[1])
    test = random.random(n) < 0.1
    train = np.flatnonzero(~test)
    scale = float(np.sqrt((vectors**2).mean())) or 1.0
    weights = [random.standard_normal((dims, width)) / math.sqrt(dims), np.zeros(width), np.zeros((width, parts)), np.zeros(parts)]
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(30):
        for rows in np.array_split(random.permutation(train), max(1, len(train) // 256)):
            x = vectors[rows] / scale
            h = np.maximum(x @ weights[0] + weights[1], 0)
            z = h @ weights[2] + weights[3]
            p = np.exp(z - z.max(1, keepdims=True))
            error = (p / p.sum(1, keepdims=True) - target[rows]) / len(rows)
            back = error @ weights[2].T * (h > 0)
            step += 1
            for i, slope in enumerate((x.T @ back, back.sum(0), h.T @ error, error.sum(0))):
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.999 * second[i] + 0.001 * slope**2
                weights[i] -= 0.003 * first[i] / (1 - 0.9**step) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    router = Router(*weights, scale)
    # Vectors are stored where the network puts them, so recall is measured on that assignment.
    stored = router.scores(vectors).argmax(1)
    order = np.argsort(-router.scores(vectors[test]), axis=1)
    position = np.argsort(order, axis=1)
    found = position[np.arange(len(order))[:, None], stored[graph[test]]]
    while router.probes < parts and len(found) and (found < router.probes).mean() < recall:
        router.probes += 1
    return router


def usable(vector: Column) -> Column:
    """True for vectors that are not null, not all zero and hold only finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(vector.isNotNull() & ~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    return np.asarray(column.flatten(), dtype=np.float64).reshape(-1, dims)


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int = 10,
    recall: float = 0.98,
    max_sample: int = 10_000,
    depth: int = 5,
    block_rows: int = 20_000,
) -> DataFrame:
    """The ``k`` nearest rows found for each row of ``vectors`` (vec_id, embedding) where ``is_query`` holds.

    The index is fitted on about ``max_sample`` vectors, picked by a hash of vec_id:
    their neighbour graph is halved ``depth`` times into balanced parts, and a small
    network learns in which parts a vector's neighbours lie. It stores every vector in
    its likeliest part and sends a query to as many parts as the sample needs for
    ``recall``. Parts are searched in blocks of about ``block_rows`` rows, so a vector
    with very many copies burdens no single task.

    Returns query_id, rank from 1, vec_id and score, the Euclidean distance in double
    precision, ties to the smaller vec_id; fewer than ``k`` rows only if there are no more
    candidates. A row is no neighbour of itself, but its copies are. Vectors that are null, zero, not finite, hold nulls or differ
    in length from most take no part. Other columns are ignored.
    """
    good = vectors.where(usable(F.col("embedding"))).select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), is_query.alias("is_query"))
    sample = sample_by_hash(good, ["vec_id", "embedding"], max_sample).select("embedding").toPandas()["embedding"]
    lengths = sample.map(len)
    dims = int(lengths.mode().iloc[0]) if len(sample) else 0
    distinct = np.unique(np.stack(sample[lengths == dims]), axis=0) if dims else np.zeros((0, 0))
    depth = min(depth, int(math.log2(max(1, len(distinct) / 100))))
    graph = neighbour_graph(distinct, k) if depth else None
    router = fit_router(distinct, graph, balanced_parts(graph, depth), recall) if depth else None

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.zeros(batch.num_rows, int)
            if router and batch.num_rows:
                found = router.scores(_matrix(batch.column(1), dims)).argmax(1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found)], names=["vec_id", "embedding", "is_query", "part"])

    schema = "vec_id long, embedding array<double>, is_query boolean, part long"
    stored = stage(good.where(F.size("embedding") == dims).mapInArrow(assign, schema), "vectors")
    rows = {r["part"]: r["count"] for r in stored.groupBy("part").count().collect()}
    sizes = np.array([rows.get(i, 0) for i in range(1 << depth)])

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            order = np.zeros((batch.num_rows, 1), int)
            if router and batch.num_rows:
                order = np.argsort(-router.scores(_matrix(batch.column(1), dims)), axis=1, kind="stable")
            # More parts than usual are needed where the likeliest hold too few rows.
            enough = (np.cumsum(sizes[order], axis=1) <= k).sum(1) + 1
            wanted = np.maximum(enough, router.probes if router else 1)
            parts = pa.array([o[:n].tolist() for o, n in zip(order, wanted)], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), parts], names=["query_id", "query", "parts"])

    blocks = F.element_at(F.create_map(*[x for i, n in enumerate(sizes) for x in (F.lit(i).cast("long"), F.lit(int(n) // block_rows + 1))]), F.col("part"))
    queries = stored.where("is_query").select("vec_id", "embedding").mapInArrow(probe, "query_id long, query array<double>, parts array<long>")
    queries = queries.select("query_id", "query", F.explode("parts").alias("part"))
    queries = queries.select("*", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"))
    # A block meets its queries in groups of bounded size, too.
    groups = max(1, int(sizes.sum()) // (1 << depth) // (50 * block_rows))
    queries = queries.withColumn("slice", F.pmod(F.xxhash64("query_id"), F.lit(groups)))
    candidates = stored.select("vec_id", "embedding", "part", F.pmod(F.xxhash64("vec_id"), blocks).cast("int").alias("block"))
    candidates = candidates.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))).alias("slice"))

    def search(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(rows):
            ids, data = rows["vec_id"].to_numpy(), np.stack(rows["embedding"].to_numpy())
            for query_id, query in zip(asked["query_id"], asked["query"]):
                distance = np.sqrt(((data - query) ** 2).sum(1))
                distance[ids == query_id] = np.inf
                near = np.flatnonzero(distance <= np.partition(distance, min(k, len(ids)) - 1)[min(k, len(ids)) - 1])
                near = near[np.lexsort((ids[near], distance[near]))][:k]
                found += [(query_id, ids[i], distance[i]) for i in near if distance[i] < np.inf]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    keys = ["part", "block", "slice"]
    found = queries.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInPandas(search, RESULT)
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
