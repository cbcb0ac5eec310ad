"""Labelled rows for the document classifiers: who may be learned from, and how many."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out() -> Column:
    """True for the fifth of documents whose labels only measure a classifier."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0).alias("held_out")


def training_labels(labels: DataFrame) -> DataFrame:
    """The labels that a classifier may learn from."""
    return labels.where(~held_out())


def sample_labels(labels: DataFrame, label: str, max_labels: int) -> DataFrame:
    """(doc_id, label, fit): one row per labelled document, at most ``max_labels`` of them.

    Documents are chosen by a hash of their id that keeps the expected number two percent below
    the limit, many standard deviations at any size that reaches it. ``fit`` marks the fifth that
    is left out of the first training step and calibrates its result.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    known = known.groupBy("doc_id").agg(F.max(F.col(label).cast("int")).alias(label))
    share = min(1.0, 0.98 * max_labels / max(known.count(), 1))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) / 1e6
    fit = F.pmod(F.xxhash64("doc_id", F.lit("fit")), F.lit(5)) == 0
    return known.where(draw < share).withColumn("fit", fit)
