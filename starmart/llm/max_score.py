"""Exact search for the largest inner products, by MaxScore.

A component is a query term and a shard's column of it is the term's postings; the most that a term
can add to a score in the shard is its bound. While the best scores so far exceed what the terms
with the smallest bounds can add together, those terms are non-essential: no vector gets among the
best by them alone. A search therefore adds up the essential terms for all vectors, and looks the
others up, largest bound first, only for vectors that can still get among the best.

Vectors are dealt into shards of bounded size and a task holds one shard at a time, past which the
queries stream; only queries are copied, once for each shard. Every shard returns its best for each
query, and the best of those are the answer.

Components are whole numbers, so scores are exact and ties are true ties: they go to the smaller id.

Edge cases: vectors that are null or hold null or non-finite components take no part; a component
that a shorter vector lacks adds nothing; rows that share a query's id aren't its results; with
fewer candidates than asked for, all are returned; scores that no long can hold count as the
largest or smallest long; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.vectors import finite_vectors
from starmart.session import materialize

#: Vectors that a shard holds about.
SHARD = 16_384

#: Terms added up before the score to beat is set, and terms looked up before vectors drop out again.
FIRST, LOOKED_UP = 8, 8

#: Whole numbers per unit of a component.
SCALE = 1024

#: Whole numbers up to here are exact in double precision.
EXACT = 2.0**53

LONG = np.iinfo(np.int64)


def term_matrix(embeddings: pa.Array, length: int = 0) -> np.ndarray:
    """Vectors as rows of whole numbers, filled up with zeros to the longest or to ``length``."""
    offsets = embeddings.offsets.to_numpy().astype(np.int64)
    sizes = np.diff(offsets)
    values = embeddings.values.slice(offsets[0], offsets[-1] - offsets[0]).to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), max(length, sizes.max(initial=0))))
    at = np.arange(len(values)) - np.repeat(offsets[:-1] - offsets[0], sizes)
    out[np.repeat(np.arange(len(sizes)), sizes), at] = np.floor(values.astype(np.float64) * SCALE)
    return out


class Shard:
    """The postings of one shard, a row for each term."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")  # so that of equal scores the first is the smallest id
        self.ids, self.postings = ids[order], np.ascontiguousarray(vectors[order].T)
        self.low, self.high = self.postings.min(axis=1), self.postings.max(axis=1)

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids, scores) of the ``k`` best vectors, best first."""
        terms = min(len(query), len(self.postings))
        query, postings = query[:terms], self.postings[:terms]
        if float(np.abs(query) @ np.maximum(np.abs(self.low), np.abs(self.high))[:terms]) >= EXACT:
            query, postings = (np.vectorize(int, otypes=[object])(x) for x in (query, postings))
        bounds = np.maximum(query * self.low[:terms], query * self.high[:terms]).astype(query.dtype)
        order = np.argsort(-bounds, kind="stable")
        query, bounds = query[order], bounds[order]
        rest = np.append(np.cumsum(bounds[::-1])[::-1], 0)  # rest[i]: the most that the terms from i on add

        def add(scores, rows: np.ndarray, start: int, stop: int) -> np.ndarray:
            """Scores of the vectors ``rows`` with the terms from ``start`` to ``stop`` added."""
            return scores + query[start:stop] @ postings[np.ix_(order[start:stop], rows)]

        alive = np.flatnonzero(self.ids != query_id)
        done = min(FIRST, terms)
        scores = add(0, alive, 0, done)
        if len(alive) > k:
            # The vectors that lead after the first terms set the score to beat.
            lead = np.argpartition(-scores, k - 1)[:k]
            least = add(scores[lead], alive[lead], done, terms).min()
            essential = max(done, int(np.argmax(rest < least))) if (rest < least).any() else terms
            scores = add(scores, alive, done, essential)
            for done in range(essential, terms, LOOKED_UP):
                competes = scores + rest[done] >= least
                alive, scores = alive[competes], scores[competes]
                scores = add(scores, alive, done, min(done + LOOKED_UP, terms))
        else:
            scores = add(scores, alive, done, terms)
        best = np.argsort(-scores, kind="stable")[:k]
        return self.ids[alive[best]], scores[best]


def _search(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Best of each shard for each query. Rows come by shard, its vectors before the queries."""
    parts, shard, number = [], None, None
    for batch in batches:
        numbers, asks = batch["shard"].to_numpy(), batch["asks"].to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero((np.diff(numbers) != 0) | (np.diff(asks) != 0)) + 1
        for start, stop in zip([0, *cuts], [*cuts, len(numbers)]):
            if start == stop:
                continue
            rows = batch.slice(start, stop - start)
            if numbers[start] != number:
                parts, shard, number = [], None, numbers[start]
            if not asks[start]:
                parts.append(rows)
                continue
            if shard is None and parts:
                held = pa.Table.from_batches(parts).combine_chunks()
                shard, parts = Shard(held["vec_id"].to_numpy(), term_matrix(held["embedding"].combine_chunks())), []
            if shard is not None:
                ids = rows["vec_id"].to_numpy()
                found = [shard.search(i, q, k) for i, q in zip(ids, term_matrix(rows["embedding"]))]
                yield pa.RecordBatch.from_pydict({
                    "query_id": np.repeat(ids, [len(x) for x, _ in found]),
                    "vec_id": np.concatenate([x for x, _ in found]),
                    "score": np.array([min(max(int(s), LONG.min), LONG.max) for _, x in found for s in x], np.int64),
                })


def largest_products(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row of ``vectors`` (vec_id, embedding) for which
    ``is_query`` holds, the ``k`` rows with the largest inner products in whole numbers.

    Of rows that share a query's id, the one with the smallest vector asks.
    """
    spark = vectors.sparkSession
    usable = finite_vectors(vectors.where(F.col("vec_id").isNotNull()))
    rows = materialize(usable.withColumn("asks", F.coalesce(is_query, F.lit(False))), "max-score-vectors")
    shards = max(-(-rows.count() // SHARD), int(spark.conf.get("spark.sql.shuffle.partitions")))

    held = rows.select(F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"), F.lit(False).alias("asks"), "vec_id", "embedding")
    queries = rows.where("asks").groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    every_shard = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    asked = queries.select(every_shard.alias("shard"), F.lit(True).alias("asks"), "vec_id", "embedding")

    dealt = held.unionByName(asked).repartitionById(shards, "shard").sortWithinPartitions("shard", "asks")
    best = dealt.mapInArrow(lambda batches: _search(batches, k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def largest_vector_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 10 largest inner products of every row of ``embeddings`` whose id is divisible by 100."""
    return largest_products(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
