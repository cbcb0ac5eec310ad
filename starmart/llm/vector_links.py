"""Near-duplicate embeddings, found by a forest of random-projection trees.

Each tree splits the vectors again and again at the median of a random direction; vectors close to
a split go to both sides, so that near pairs rarely part, and several trees make a loss in all of
them unlikely. Vectors are compared within leaves only, by their exact cosine, and links are
followed transitively.

The splits are fitted on a bounded sample (``SAMPLE`` vectors); every vector is indexed. Equal
vectors are compared once, as one representative with a count. A leaf of any size is cut into
chunks and compared chunk by chunk in separate tasks, each of which returns one row per vector
rather than its pairs. A pair that shares several leaves counts in the first of them only.

Edge cases: vectors that are null, zero, of unusual length or hold null or non-finite components
link with nothing and are kept; repeated rows link with each other; a row without vec_id has no
links, no component and isn't kept; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.components import connected_components
from starmart.llm.vectors import matrix, usable_vectors
from starmart.session import materialize

MIN_COSINE = 0.95
TREES = 4

#: Vectors that the splits are fitted on, and the fewest of them in a leaf.
SAMPLE, SAMPLE_LEAF = 20_000, 16

#: Vectors a leaf should hold, and vectors per chunk of a larger leaf.
LEAF, CHUNK = 256, 512

#: Half-width of the overlap at a split, in standard deviations of a linked pair's distance there.
SPILL = 0.5

COMPARED = "vec_id long, links long, root long"


class Forest:
    """Random directions and thresholds of every inner node, level by level."""

    def __init__(self, sample: np.ndarray, depth: int, min_cosine: float, trees: int = TREES):
        rng = np.random.default_rng(5)
        dims = sample.shape[1]
        self.depth, self.trees = depth, trees
        self.margin = SPILL * np.sqrt(max(2 - 2 * min_cosine, 0) / dims)
        self.directions = rng.normal(size=(trees, 2**depth, dims))
        self.directions /= np.linalg.norm(self.directions, axis=2, keepdims=True)
        self.thresholds = np.zeros((trees, 2**depth))
        for tree in range(trees):
            nodes = np.ones(len(sample), np.int64)
            for level in range(depth):
                along = self._along(tree, sample, nodes)
                for node in range(2**level, 2 ** (level + 1)):
                    if (inside := along[nodes == node]).size:
                        self.thresholds[tree, node] = np.median(inside)
                nodes = 2 * nodes + (along > self.thresholds[tree, nodes])

    def _along(self, tree: int, vectors: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return np.einsum("ij,ij->i", vectors, self.directions[tree, nodes])

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, leaf) of every leaf that a vector belongs to; leaves are numbered over all trees."""
        rows, leaves = [], []
        for tree in range(self.trees):
            row, node = np.arange(len(vectors)), np.ones(len(vectors), np.int64)
            for _ in range(self.depth):
                off = self._along(tree, vectors[row], node) - self.thresholds[tree, node]
                left, right = off <= self.margin, off > -self.margin
                row = np.concatenate([row[left], row[right]])
                node = np.concatenate([2 * node[left], 2 * node[right] + 1])
            rows.append(row)
            leaves.append(tree * 2**self.depth + node - 2**self.depth)
        return np.concatenate(rows), np.concatenate(leaves)


def _unit(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    vectors = matrix(column)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _compare(block: pa.Table, min_cosine: float) -> pa.Table:
    """Links found in one leaf, or between two chunks of it: for each vector with a link, how many
    rows it links to and the smallest id that it reaches within the block."""
    ids, copies = block["vec_id"].to_numpy(), block["copies"].to_numpy()
    chunk, vectors, leaf = block["chunk"].to_numpy(), _unit(block["embedding"]), block["leaf"][0].as_py()
    near = vectors @ vectors.T >= min_cosine
    np.fill_diagonal(near, False)
    if block["first"][0].as_py() != block["second"][0].as_py():
        near &= chunk[:, None] != chunk[None, :]
    linked = near.any(axis=1)
    ids, copies, near = ids[linked], copies[linked], near[np.ix_(linked, linked)]
    # Leave out the pairs that meet in an earlier leaf as well.
    lists = block["leaves"].combine_chunks().filter(pa.array(linked))
    owner = np.repeat(np.arange(len(ids)), np.diff(lists.offsets.to_numpy()))
    leaves = lists.flatten().to_numpy()
    earlier, column = np.unique(leaves[leaves < leaf], return_inverse=True)
    member = np.zeros((len(ids), len(earlier)), np.float32)
    member[owner[leaves < leaf], column] = 1
    near &= member @ member.T == 0
    root, (a, b) = ids.copy(), np.nonzero(near)
    while True:
        before = root.copy()
        np.minimum.at(root, a, before[b])
        if (root == before).all():
            break
    found = near.any(axis=1)
    return pa.table({"vec_id": ids[found], "links": (near @ copies)[found], "root": root[found]})


def vector_links(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """(vec_id, n_links, component_id) for every row of ``vectors`` (vec_id, embedding)."""
    usable = usable_vectors(vectors)
    classes = materialize(
        usable.groupBy("embedding").agg(F.min("vec_id").alias("class"), F.count("*").alias("copies")), "vector-classes"
    )
    total = classes.count()
    share = min(1.0, SAMPLE / max(total, 1))
    sample = classes.where(F.pmod(F.xxhash64("class", F.lit("sample")), F.lit(1_000_000)) / 1e6 < share)
    links = _links(classes, sample.select("embedding").toArrow(), total, min_cosine) if total else None
    known = vectors.select("vec_id", "embedding").join(classes, "embedding", "left")
    if links is None:
        return known.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    groups = connected_components(links.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("vec_id").agg(F.sum("links").alias("links"))
    found = classes.select("class", "copies").join(counts, F.col("class") == F.col("vec_id"), "left").drop("vec_id")
    found = found.join(groups, F.col("class") == F.col("node"), "left").select(
        F.col("class").alias("of"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "class").alias("component_id"),
    )
    has_id = F.col("vec_id").isNotNull()
    return known.join(found, F.when(has_id, F.col("class")) == F.col("of"), "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        F.when(has_id, F.coalesce("component_id", "vec_id")).alias("component_id"),
    )


def _links(classes: DataFrame, sample: pa.Table, total: int, min_cosine: float) -> DataFrame:
    rows = max(sample.num_rows, 1)
    depth = max(0, int(np.ceil(np.log2(total / LEAF))), 0)
    depth = min(depth, max(0, int(np.log2(rows / SAMPLE_LEAF))))
    dims = len(classes.select("embedding").first()[0])
    forest = Forest(_unit(sample["embedding"]) if sample.num_rows else np.zeros((0, dims)), depth, min_cosine)

    def place(batches):
        for batch in batches:
            row, leaf = forest.leaves(_unit(batch.column("embedding")))
            order = np.argsort(row, kind="stable")
            ends = np.searchsorted(row[order], np.arange(batch.num_rows + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(leaf[order].astype(np.int32)))
            yield batch.append_column("leaves", lists)

    kind = dict(classes.dtypes)["embedding"]
    indexed = classes.select(F.col("class").alias("vec_id"), "copies", "embedding")
    indexed = indexed.mapInArrow(place, f"vec_id long, copies long, embedding {kind}, leaves array<int>")
    indexed = materialize(indexed, "vector-leaves")
    # A leaf's rows fall into chunks by a hash of their id; every two chunks meet in one group.
    sizes = indexed.select(F.explode("leaves").alias("leaf")).groupBy("leaf").count()
    sizes = sizes.select("leaf", F.ceil(F.col("count") / CHUNK).cast("int").alias("chunks"))
    placed = indexed.select("*", F.explode("leaves").alias("leaf")).join(sizes, "leaf")
    placed = placed.withColumn("chunk", F.pmod(F.xxhash64("vec_id"), "chunks").cast("int"))
    placed = placed.withColumn("other", F.explode(F.expr("sequence(0, chunks - 1)")))
    blocks = placed.select(
        "leaf", F.least("chunk", "other").alias("first"), F.greatest("chunk", "other").alias("second"),
        "chunk", "vec_id", "copies", "embedding", "leaves",
    )
    compared = blocks.groupBy("leaf", "first", "second").applyInArrow(lambda t: _compare(t, min_cosine), COMPARED)
    return materialize(compared, "vector-links")


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and groups of every row of ``embeddings``; one vector of each group is kept."""
    found = vector_links(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
