"""Approximate nearest neighbours with learned partitions.

A bounded sample of the vectors gives a neighbour graph.  The graph is cut into parts of equal
size that keep neighbours together, and a small classifier learns to tell a vector's part.  It
then places every vector of the table, and sends each query to its most probable parts, where
the exact distances are computed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelens.session import write_table

SAMPLE_ROWS = 10_000
GRAPH_NEIGHBOURS = 10
CANDIDATES_PER_BLOCK = 20_000
QUERIES_PER_BLOCK = 2_000


@dataclass(frozen=True)
class PartClassifier:
    """Linear classifier of standardized vectors into parts."""

    mean: np.ndarray
    scale: float
    weights: np.ndarray
    bias: np.ndarray

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.mean) / self.scale @ self.weights + self.bias


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def neighbour_graph(sample: DataFrame, vectors: np.ndarray) -> np.ndarray:
    """For each sampled vector the positions of its nearest others, found block by block on the
    cluster."""
    shared = sample.sparkSession.sparkContext.broadcast(vectors)
    k = min(GRAPH_NEIGHBOURS, len(vectors) - 1)

    def nearest(batches):
        every = shared.value
        squares = (every**2).sum(axis=1)
        for batch in batches:
            for at in np.array_split(batch["id"].to_numpy(), -(-len(batch) // 256)):
                distance = squares - 2 * every[at] @ every.T
                distance[np.arange(len(at)), at] = np.inf
                yield pd.DataFrame({"id": at, "near": list(np.argpartition(distance, k - 1, axis=1)[:, :k].astype(np.int64))})

    found = sample.sparkSession.range(len(vectors)).mapInPandas(nearest, "id long, near array<long>").toArrow().sort_by("id")
    return np.array(found["near"].to_pylist(), np.int64).reshape(len(vectors), k)


def balanced_parts(vectors: np.ndarray, near: np.ndarray, parts: int, rounds: int = 40, slack: float = 1.3) -> np.ndarray:
    """Cut the neighbour graph into ``parts`` (a power of two) of about equal size with few edges
    between them: halve along the widest direction, then move vertices to the part of most of
    their neighbours while it has room."""
    part = np.zeros(len(vectors), np.int64)
    for level in range(parts.bit_length() - 1):
        for p in range(1 << level):
            own = np.flatnonzero(part == p)
            if len(own) > 1:
                centred = vectors[own] - vectors[own].mean(axis=0)
                direction = np.linalg.eigh(centred.T @ centred)[1][:, -1]
                part[own[np.argsort(centred @ direction, kind="stable")[len(own) // 2:]]] += 1 << level
    room = int(np.ceil(slack * len(vectors) / parts))
    source, target = np.repeat(np.arange(len(near)), near.shape[1]), near.ravel()
    for _ in range(rounds):
        votes = np.zeros((len(vectors), parts), np.int32)
        np.add.at(votes, (source, part[target]), 1)
        np.add.at(votes, (target, part[source]), 1)
        best = votes.argmax(axis=1)
        gain = votes[np.arange(len(part)), best] - votes[np.arange(len(part)), part]
        size, moved = np.bincount(part, minlength=parts), 0
        for v in np.argsort(-gain, kind="stable")[:np.count_nonzero(gain > 0)]:
            if size[best[v]] < room:
                size[part[v]] -= 1
                size[best[v]] += 1
                part[v] = best[v]
                moved += 1
        if not moved:
            break
    return part


def train_classifier(vectors: np.ndarray, part: np.ndarray, parts: int, steps: int = 200) -> PartClassifier:
    """Multinomial logistic regression by full-batch Adam steps."""
    mean, scale = vectors.mean(axis=0), float(vectors.std()) or 1.0
    x, wanted = np.hstack([(vectors - mean) / scale, np.ones((len(vectors), 1))]), np.eye(parts)[part]
    w, m, v = (np.zeros((x.shape[1], parts)) for _ in range(3))
    for step in range(1, steps + 1):
        z = x @ w
        p = np.exp(z - z.max(axis=1, keepdims=True))
        gradient = x.T @ (p / p.sum(axis=1, keepdims=True) - wanted) / len(x) + 1e-4 * w
        m, v = 0.9 * m + 0.1 * gradient, 0.99 * v + 0.01 * gradient**2
        w -= 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return PartClassifier(mean, scale, w[:-1], w[-1])


def _block_search(k: int):
    """The ``k`` nearest candidates of each query within one block of either."""

    def search(candidates: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(candidates) and len(queries):
            ids, every = candidates["id"].to_numpy(), _matrix(candidates["vector"])
            squares = (every**2).sum(axis=1)
            for query, q in zip(queries["id"], _matrix(queries["vector"])):
                rough = squares - 2 * (every @ q)
                rough[ids == query] = np.inf
                # Rounding must not decide between near ties, so all within its reach are measured.
                reach = 1e-9 * (squares.max() + q @ q)
                limit = np.partition(rough, k - 1)[k - 1] if len(rough) > k else np.inf
                close = np.flatnonzero((rough <= limit + reach) & (ids != query))
                exact = np.sqrt(((every[close] - q) ** 2).sum(axis=1))
                order = np.lexsort((ids[close], exact))[:k]
                found.append(pd.DataFrame({"query_id": query, "id": ids[close][order], "score": exact[order]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "id": [], "score": []}).astype(
            {"query_id": "int64", "id": "int64", "score": "float64"})

    return search


def nearest_neighbours(df: DataFrame, is_query: Column, id: str = "vec_id", vector: str = "embedding", k: int = 10,
                       parts: int = 32, probes: int = 22, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The ``k`` nearest other vectors of each row where ``is_query`` (on the id) holds.

    Columns: ``query_id``, ``rank`` (from 1), ``id`` and ``score``, the Euclidean distance in
    double precision; ties go to the smaller id.  The index is fitted on about ``sample_rows``
    vectors, chosen by hash, and holds every vector.  ``probes`` parts are searched for each query, and
    more where these hold fewer than ``k`` others, so a query gets fewer only if the table has
    fewer.

    Null ids, and vectors that are null, all zero, of another length than most, or with null or
    non-finite components take no part.  Rows that repeat an id count once, with the smallest
    vector.  Other columns are not read; without usable vectors the result is empty.
    """
    value = F.col("vector")
    finite = F.forall(value, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    usable = df.select(F.col(id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector")).where(
        F.col("id").isNotNull() & finite & F.exists(value, lambda x: x != 0))
    vectors = write_table(usable.groupBy("id", F.size("vector").alias("length")).agg(F.min("vector").alias("vector")), "vectors")
    sizes = vectors.groupBy("length").count().orderBy(F.desc("count"), "length").first()
    spark, result = df.sparkSession, f"query_id long, rank int, {id} long, score double"
    if sizes is None:
        return spark.createDataFrame([], result)
    vectors = vectors.where(F.col("length") == sizes["length"]).groupBy("id").agg(F.min("vector").alias("vector"))

    share = min(1.0, sample_rows / sizes["count"])
    chosen = vectors.where(F.shiftrightunsigned(F.xxhash64("id"), 11) * F.lit(2.0**-53) < share).select("id", "vector").toArrow().sort_by("id")
    sample = np.array(chosen["vector"].to_pylist(), np.float64).reshape(len(chosen), sizes["length"])
    parts = 1 << max(0, min(parts, len(sample) // (4 * k)).bit_length() - 1)
    if parts > 1:
        classifier = train_classifier(sample, balanced_parts(sample, neighbour_graph(vectors, sample), parts), parts)
    else:
        classifier = PartClassifier(np.zeros(sizes["length"]), 1.0, np.zeros((sizes["length"], 1)), np.zeros(1))

    def place(batches):
        for batch in batches:
            if len(batch):
                yield batch.assign(part=classifier.scores(_matrix(batch["vector"])).argmax(axis=1))

    index = write_table(vectors.select("id", "vector").mapInPandas(place, "id long, vector array<double>, part long"), "vector_index")
    held = np.zeros(parts, np.int64)
    for row in index.groupBy("part").count().collect():
        held[row["part"]] = row["count"]

    def route(batches):
        for batch in batches:
            if len(batch):
                order = np.argsort(-classifier.scores(_matrix(batch["vector"])), axis=1, kind="stable")
                enough = (np.cumsum(held[order], axis=1) <= k).sum(axis=1) + 1
                yield batch.assign(part=[o[:max(probes, n)] for o, n in zip(order, enough)])

    routed = write_table(
        index.where(is_query).select("id", "vector").mapInPandas(route, "id long, vector array<double>, part array<long>")
        .withColumn("part", F.explode("part")), "routed_queries")
    blocks = F.broadcast(  # one row per part
        index.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / CANDIDATES_PER_BLOCK).alias("candidate_blocks"))
        .join(routed.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / QUERIES_PER_BLOCK).alias("query_blocks")), "part"))

    def dealt(rows, own, other):
        return (rows.join(blocks, "part").withColumn(own, F.pmod(F.xxhash64("id"), F.col(f"{own}s")))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1)))
                .select("part", "candidate_block", "query_block", "id", "vector"))

    key = ["part", "candidate_block", "query_block"]
    found = (
        dealt(index, "candidate_block", "query_block").groupBy(*key)
        .cogroup(dealt(routed, "query_block", "candidate_block").groupBy(*key))
        .applyInPandas(_block_search(k), "query_id long, id long, score double")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id), "score")
