"""Exact, seeded, repeatable sampling and splitting."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Leading hexadecimal digits of the hash that rows are counted by: at most 65,536 counts.
PART_DIGITS = 4


def sample_order(key: str, seed: int):
    """Sort key of the sample: lower-case hex MD5 of '<seed>:<key>' (UTF-8), ties by the key."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))


def split_exact(
    df: DataFrame,
    key: str,
    *,
    fraction: float = 0.2,
    seed: int = 1,
    column: str = "split",
    sample_label: str = "holdout",
    rest_label: str = "main",
) -> DataFrame:
    """Label exactly ``round(fraction * n)`` rows as the sample, the rest as the remainder.

    Rows are ordered by a hash of the seed and the (unique) key, so the result does not depend on
    partitioning or row order, and the split is disjoint and complete by construction. Nothing is
    sorted as a whole: rows are counted per leading part of the hash, which shows where the last
    sampled row lies, only that part is ordered to find it, and a filter then labels every row.
    ``df`` is read several times and must give the same rows each time. Python's ``round`` is
    reproduced with half-to-even rounding.
    """
    hashed = df.withColumn("_h", sample_order(key, seed))
    part = F.substring("_h", 1, PART_DIGITS)
    k = round(fraction * df.count())
    label = F.lit(rest_label)
    if k:
        counts = hashed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
        upto = F.sum("_n").over(Window.orderBy("_part"))
        cut = counts.withColumn("_upto", upto).where(F.col("_upto") >= k).orderBy("_part").first()
        place = k - (cut["_upto"] - cut["_n"])
        last = hashed.where(part == cut["_part"]).select("_h", key).orderBy("_h", key).offset(place - 1).first()
        sampled = (F.col("_h") < last[0]) | ((F.col("_h") == last[0]) & (F.col(key) <= last[1]))
        label = F.when(sampled, F.lit(sample_label)).otherwise(label)
    return hashed.withColumn(column, label).select(*df.columns, column)


def split_complement(df: DataFrame, sample: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose key is not in ``sample``."""
    return df.join(sample.select(key), on=key, how="left_anti")
