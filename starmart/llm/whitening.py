"""Whitening of embeddings: uncorrelated components of equal variance, strongest first.

Components are taken as whole numbers (``SCALE`` per unit), so that counts and sums are exact. The
centred rows become an MLlib BlockMatrix. Its transpose times itself gives the scatter, which is no
larger than the vectors are long and is taken apart on the driver; the matrix times the whitening
matrix projects all rows.

Edge cases: rows whose vector is null or holds null or non-finite entries are dropped; shorter
vectors count as if filled up with zeros; entries beyond ``LARGEST`` count as that; directions
without variance can't be whitened and are left out, so equal vectors or an empty table give no
rows; rows that share an id each get their own; ``deviation`` is null where no long can hold it.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices, MatrixUDT
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.vectors import finite_vectors
from starmart.operators.keys import number_rows
from starmart.session import materialize, scratch_path

#: Whole numbers per unit of a component, and what is added to them.
SCALE, SHIFT = 1024, 100_000

#: Entries at most this large are told apart.
LARGEST = float(1 << 20)

#: Rows of a matrix block.
BLOCK_ROWS = 1024

#: Share of the largest variance below which a direction counts as having none.
NO_VARIANCE = 1e-12

SCHEMA = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def whole_numbers(vectors: DataFrame, length: int) -> DataFrame:
    """(vec_id, x): the entries as whole numbers, filled up to ``length``."""

    def entry(i: Column) -> Column:
        value = F.greatest(F.least(F.get("embedding", i).cast("double"), F.lit(LARGEST)), F.lit(-LARGEST))
        return F.when(i < F.size("embedding"), F.floor(value * SCALE)).otherwise(F.lit(0)) + SHIFT

    return vectors.select("vec_id", F.transform(F.sequence(F.lit(0), F.lit(length - 1)), entry).alias("x"))


def stored_as(df: DataFrame, label: str, schema: T.StructType) -> DataFrame:
    """``df`` written to the checkpoint folder and read with ``schema``, which may take a matrix for
    the struct of its parts or the other way round."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(schema).parquet(path)


def row_blocks(rows: DataFrame, length: int) -> DataFrame:
    """(block, matrix): ``rows`` (row, values) as matrices of ``BLOCK_ROWS`` rows, stored.

    A matrix column is stored as a struct of its parts, so SQL can put matrices together.
    """
    held = F.array_sort(F.collect_list(F.struct("row", "values")))
    grouped = rows.groupBy(F.floor(F.col("row") / BLOCK_ROWS).alias("block")).agg(held.alias("rows"))
    none = F.lit(None).cast("array<int>")
    parts = {
        "type": F.lit(1).cast("byte"), "numRows": F.size("rows"), "numCols": F.lit(length), "colPtrs": none, "rowIndices": none,
        "values": F.flatten(F.transform("rows", lambda x: x["values"])), "isTransposed": F.lit(True),
    }
    made = grouped.select("block", F.struct(*[v.alias(k) for k, v in parts.items()]).alias("matrix"))
    return stored_as(made, "row-blocks", T.StructType([T.StructField("block", T.LongType()), T.StructField("matrix", MatrixUDT())]))


def block_matrix(blocks: DataFrame, row: Column, column: Column, high: int, wide: int, columns: int) -> BlockMatrix:
    """The matrix whose ``blocks`` stand at the block coordinates ``row`` and ``column``."""
    at = F.struct(row.cast("long").alias("row"), column.cast("long").alias("column"))
    made = callMLlibFunc("createBlockMatrix", blocks.select(at.alias("at"), "matrix"), BLOCK_ROWS, wide, high * BLOCK_ROWS, wide * columns)
    return BlockMatrix(made, BLOCK_ROWS, wide)


def scatter(blocks: DataFrame, count: int, length: int, splits: int) -> np.ndarray:
    """The transpose of the rows times the rows. The blocks are multiplied in ``splits`` parts, whose
    products are added up."""
    tall = block_matrix(blocks, F.col("block"), F.lit(0), count, length, 1)
    product = tall.transpose()._java_matrix_wrapper.call("multiply", tall._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, length, length).toLocalMatrix().toArray()


def project(blocks: DataFrame, count: int, onto: np.ndarray, splits: int) -> DataFrame:
    """(row, z): every row times the matrix ``onto``.

    MLlib cuts a product into as many parts along its rows as along its columns. So that all parts
    are used, the blocks are laid out as a square and multiplied with copies of ``onto`` along the
    diagonal of another.
    """
    spark = blocks.sparkSession
    length, k = onto.shape
    side = math.isqrt(splits - 1) + 1
    square = block_matrix(blocks, F.floor(F.col("block") / side), F.col("block") % side, -(-count // side), length, side)
    copies = [((i, i), Matrices.dense(length, k, onto.ravel(order="F").tolist())) for i in range(side)]
    diagonal = BlockMatrix(spark.sparkContext.parallelize(copies, 1), length, k, length * side, k * side)
    product = callMLlibFunc("getMatrixBlocks", square.multiply(diagonal)._java_matrix_wrapper._java_model)
    at = T.StructType([T.StructField("row", T.IntegerType()), T.StructField("column", T.IntegerType())])
    plain = T.StructType([T.StructField("at", at), T.StructField("matrix", MatrixUDT.sqlType())])
    named = product.select(*[F.col(old).cast(at).alias("at") if new == "at" else F.col(old).alias(new) for old, new in zip(product.columns, plain.names)])
    parts = stored_as(named, "whitened-blocks", plain)
    first = (F.col("at.row").cast("long") * side + F.col("at.column")) * BLOCK_ROWS
    high = F.col("matrix.numRows")
    return parts.select(first.alias("first"), high.alias("high"), F.col("matrix.values").alias("values"), F.explode(F.sequence(F.lit(0), high - 1)).alias("i")).select(
        (F.col("first") + F.col("i")).alias("row"), F.array(*[F.get("values", F.col("i") + F.col("high") * c) for c in range(k)]).alias("z")
    )


def identity_error(projected: DataFrame, k: int) -> float:
    """The largest entry of the covariance of ``z`` minus the identity, by size."""
    z = [F.col("z")[i] for i in range(k)]
    means = projected.agg(*[F.avg(x) for x in z]).first()
    pairs = [(i, j) for i in range(k) for j in range(i + 1)]
    found = projected.agg(*[F.avg((z[i] - F.lit(means[i])) * (z[j] - F.lit(means[j]))) for i, j in pairs]).first()
    return max(abs(value - (i == j)) for value, (i, j) in zip(found, pairs))


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """A row for each vector (vec_id, embedding) and each of the strongest ``components``: ``n``
    vectors in all, the squared ``deviation`` of the vector's n-fold from their sum, the ``whitened``
    value, the share of the variance ``explained``, and how far the whitened values' covariance is
    from the identity."""
    spark = vectors.sparkSession
    usable = finite_vectors(vectors)
    length = usable.agg(F.max(F.size("embedding"))).first()[0] or 0
    empty = spark.createDataFrame([], SCHEMA)
    if not length:
        return empty
    points = materialize(number_rows(whole_numbers(usable, length), ["vec_id", "x"], "row", start=0), "whitening-rows")
    n, *sums = points.agg(F.count("row"), *[F.sum(F.col("x")[i]) for i in range(length)]).first()

    means = F.array(*[F.lit(s / n) for s in sums])
    blocks = row_blocks(points.select("row", F.zip_with("x", means, lambda x, m: x - m).alias("values")), length)
    count, splits = -(-n // BLOCK_ROWS), int(spark.conf.get("spark.sql.shuffle.partitions"))
    covariance = scatter(blocks, count, length, splits) / n
    variances, directions = np.linalg.eigh((covariance + covariance.T) / 2)
    variances, directions = variances[::-1], directions[:, ::-1]
    k = int((variances[:components] > max(variances[0], 0) * NO_VARIANCE).sum())
    if not k:
        return empty
    projected = materialize(project(blocks, count, directions[:, :k] / np.sqrt(variances[:k]), splits), "whitened-rows")

    explained = F.array(*[F.lit(float(v / np.trace(covariance))) for v in variances[:k]])
    apart = F.zip_with("x", F.array(*[F.lit(s) for s in sums]), lambda x, s: F.lit(n) * x - s)
    fits = F.aggregate(apart, F.lit(0.0), lambda total, x: total + x.cast("double") * x) < 2.0**63
    deviation = F.when(fits, F.aggregate(apart, F.lit(0).cast("long"), lambda total, x: total + x * x))
    return points.select("vec_id", "row", deviation.alias("deviation")).join(projected, "row").select(
        "vec_id", "deviation", F.posexplode("z").alias("at", "whitened")
    ).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, "at").alias("explained"), F.lit(identity_error(projected, k)).alias("identity_error"),
    )


def whitened_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The eight strongest whitened components of all ``embeddings``."""
    return whiten(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
