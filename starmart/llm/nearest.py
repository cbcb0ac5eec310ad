"""Nearest neighbours by inner product, from vantage-point trees over shards of the vectors.

One more component makes all vectors of a shard equally long, which turns the largest inner product
into the smallest distance. Each shard's tree splits its vectors by their distance from a vantage
point; a search goes down the nearer side first and enters the other only if the triangle
inequality leaves room for a better neighbour. ``relax`` shrinks that room: one gives exact search,
larger values skip more. All scores are exact inner products of the original vectors.

Equal vectors are searched as one, which stands for the smallest ids that have it, so that their
scores tie exactly and no copy is skipped.

Queries and vectors are dealt into blocks and shards of bounded size, and every block meets every
shard in a task of its own; a task returns the best few of its shard for each query.

Edge cases: vectors that are null, zero, of unusual length or hold null or non-finite components
take no part; rows that share a query's id aren't its neighbours; equal scores go to the smaller id;
with fewer candidates than asked for, all are returned; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.vectors import matrix, usable_vectors
from starmart.session import materialize

#: Vectors per shard, queries per block, and vectors per leaf of a tree.
SHARD, BLOCK, LEAF = 8192, 4096, 256

#: How much the room for better neighbours shrinks.
RELAX = 1.1

#: Parts in which a vector's copies are thinned out before they meet.
PARTS = 16


class VantageTree:
    """A tree over one shard; ``search`` takes all queries of a block down together."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        lengths = (vectors**2).sum(axis=1)
        self.ids, self.vectors = ids, vectors
        self.even = np.column_stack([vectors, np.sqrt(np.maximum(lengths.max() - lengths, 0))])
        self.longest = lengths.max()
        self.rng = np.random.default_rng(3)
        self.root = self._grow(np.arange(len(ids)))

    def _grow(self, rows: np.ndarray):
        if len(rows) <= LEAF:
            return rows
        point = self.even[self.rng.choice(rows)]
        away = np.linalg.norm(self.even[rows] - point, axis=1)
        radius = np.median(away)
        inside = away <= radius
        if inside.all():  # many tie at the largest distance: they go outside together
            inside = away < radius
        if not inside.any():  # no distance parts these vectors: halves that are both searched
            half = len(rows) // 2
            return point, None, self._grow(rows[:half]), self._grow(rows[half:])
        return point, radius, self._grow(rows[inside]), self._grow(rows[~inside])

    def search(self, queries: np.ndarray, k: int, relax: float) -> tuple[np.ndarray, np.ndarray]:
        """(ids, scores) of the ``k`` best for each query; missing ones have a score of -inf."""
        self.queries, self.relax = queries, relax
        self.lengths = (queries**2).sum(axis=1)
        self.best = np.full((len(queries), k), -np.inf)
        self.best_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
        self._visit(self.root, np.arange(len(queries)))
        return self.best_ids, self.best

    def _reach(self, who: np.ndarray) -> np.ndarray:
        """Distance within which a vector would be among a query's best so far."""
        return np.sqrt(np.maximum(self.longest + self.lengths[who] - 2 * self.best[who, -1], 0)) + 1e-9

    def _visit(self, node, who: np.ndarray) -> None:
        if not len(who):
            return
        if isinstance(node, np.ndarray):
            scores = self.queries[who] @ self.vectors[node].T
            ids = np.broadcast_to(self.ids[node], scores.shape)
            scores, ids = np.hstack([self.best[who], scores]), np.hstack([self.best_ids[who], ids])
            order = np.lexsort((ids, -scores), axis=1)[:, : self.best.shape[1]]
            self.best[who] = np.take_along_axis(scores, order, axis=1)
            self.best_ids[who] = np.take_along_axis(ids, order, axis=1)
            return
        point, radius, inside, outside = node
        if radius is None:
            self._visit(inside, who)
            self._visit(outside, who)
            return
        away = np.sqrt(np.maximum(self.lengths[who] + self.longest - 2 * self.queries[who] @ point[:-1], 0))
        near = away <= radius
        self._visit(inside, who[near])
        self._visit(outside, who[~near])
        room = np.abs(away - radius) * self.relax <= self._reach(who)
        self._visit(outside, who[near & room])
        self._visit(inside, who[~near & room])


def distinct_vectors(rows: DataFrame, copies: int) -> DataFrame:
    """(vec_id, ids, embedding): every distinct vector with the ``copies`` smallest ids that have it,
    the smallest of them also as ``vec_id``."""
    part = F.pmod(F.xxhash64("vec_id"), F.lit(PARTS))
    for keys in (["embedding", part], ["embedding"]):
        place = F.dense_rank().over(Window.partitionBy(*keys).orderBy("vec_id"))
        rows = rows.withColumn("place", place).where(F.col("place") <= copies).drop("place")
    ids = F.array_sort(F.collect_list("vec_id"))
    return rows.groupBy("embedding").agg(ids.alias("ids")).select(F.col("ids")[0].alias("vec_id"), "ids", "embedding")


def expand(asked: np.ndarray, found: np.ndarray, scores: np.ndarray, ids: dict[int, list[int]], k: int) -> pa.Table:
    """(query_id, vec_id, score): the ``k`` best rows for each query, from its best distinct vectors."""
    out = []
    for query, vectors, values in zip(asked.tolist(), found.tolist(), scores.tolist()):
        rows = [(-s, i) for v, s in zip(vectors, values) if s > -np.inf for i in ids[v] if i != query]
        out += [(query, i, -s) for s, i in sorted(rows)[:k]]
    query_id, vec_id, score = zip(*out) if out else ((), (), ())
    return pa.table({"query_id": pa.array(query_id, pa.int64()), "vec_id": pa.array(vec_id, pa.int64()), "score": pa.array(score, pa.float64())})


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, relax: float = RELAX) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest rows of ``vectors`` (vec_id, embedding)
    for each row for which ``is_query`` holds."""
    if relax < 1:
        raise ValueError("relax must be at least 1")
    rows = materialize(usable_vectors(vectors).withColumn("is_query", F.coalesce(is_query, F.lit(False))), "vectors")
    distinct = materialize(distinct_vectors(rows.select("vec_id", "embedding"), k + 1), "distinct-vectors")
    total, asked = distinct.count(), rows.where("is_query").count()
    shards, blocks = max(1, -(-total // SHARD)), max(1, -(-asked // BLOCK))

    def dealt(part: DataFrame, own: str, own_n: int, other: str, other_n: int, query: bool) -> DataFrame:
        part = part.withColumn(own, F.pmod(F.xxhash64("vec_id", F.lit(own)), F.lit(own_n)).cast("int"))
        part = part.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_n - 1))))
        return part.select("shard", "block", F.lit(query).alias("asks"), "vec_id", "ids", "embedding")

    pairs = dealt(distinct, "shard", shards, "block", blocks, False).union(
        dealt(rows.where("is_query").withColumn("ids", F.array("vec_id")), "block", blocks, "shard", shards, True)
    )

    def search(table: pa.Table) -> pa.Table:
        asks = table["asks"].to_numpy()
        ids, all_vectors = table["vec_id"].to_numpy(), matrix(table["embedding"])
        if asks.all() or not asks.any():
            return pa.table({"query_id": ids[:0], "vec_id": ids[:0], "score": np.zeros(0)})
        tree = VantageTree(ids[~asks], all_vectors[~asks])
        # One more than asked for, as a query's own vector may stand for nothing but the query.
        found, scores = tree.search(all_vectors[asks], k + 1, relax)
        return expand(ids[asks], found, scores, dict(zip(ids[~asks].tolist(), table.filter(pa.array(~asks))["ids"].to_pylist())), k)

    best = pairs.groupBy("shard", "block").applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest rows of ``embeddings`` for every row whose id is divisible by 20."""
    return nearest_neighbours(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
