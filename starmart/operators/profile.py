"""Profiling a table as distributed aggregations that return DataFrames.

Every per-column figure of one table comes from a single scan: the columns are unpivoted into
(column, value) pairs (cast to text so mixed types fit one column) and aggregated together, so
adding columns adds work to one job instead of one job per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.operators.clean import missing, row_digest


def shape(df: DataFrame) -> DataFrame:
    """Row count (repeats included) and column count."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count", F.lit(len(df.columns)).cast("int").alias("column_count")
    )


def schema_table(df: DataFrame) -> DataFrame:
    """Position (from 1), name and lower-case Spark type name of each column."""
    rows = [
        (i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)
    ]
    return df.sparkSession.createDataFrame(
        rows, "position int, column_name string, data_type string"
    )


def null_counts(df: DataFrame, only_present: bool = True) -> DataFrame:
    """Missing values per column (NULL, and NaN in floating-point columns)."""
    exprs = [
        F.count_if(missing(f.name, f.dataType)).alias(f.name) for f in df.schema.fields
    ]
    wide = df.agg(*exprs)
    long = wide.unpivot([], df.columns, "column_name", "missing_count")
    return long.where(F.col("missing_count") > 0) if only_present else long


def _as_text(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Columns cast to text with a marker keeping NaN apart from the text 'NaN'."""
    types = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for c in cols:
        col = F.col(c)
        if isinstance(types[c], (T.DoubleType, T.FloatType)):
            text = F.when(F.isnan(col), F.lit("\u0000NaN")).otherwise(col.cast("string"))
        else:
            text = col.cast("string")
        out.append(text.alias(c))
    return df.select(*out)


def _pairs(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return _as_text(df, cols).unpivot([], list(cols), "column_name", "value")


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Number of distinct values per column, NULL counted as one value when it occurs.

    Columns not in the table are skipped. Values compare exactly (case, spaces, Unicode form).
    """
    present = [c for c in cols if c in df.columns]
    pairs = _pairs(df, present).distinct()
    return pairs.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_count"))


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Frequency of every non-NULL value per column, most frequent first."""
    present = [c for c in cols if c in df.columns]
    pairs = _pairs(df, present).where(F.col("value").isNotNull())
    return (
        pairs.groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("frequency"))
        .orderBy("column_name", F.desc("frequency"), "value")
    )


def duplicate_count(df: DataFrame) -> DataFrame:
    """Rows minus distinct rows over all columns (NULL equals NULL, NaN equals NaN)."""
    digest = row_digest(df.columns)
    grouped = df.select(digest["a"].alias("_a"), digest["b"].alias("_b")).groupBy("_a", "_b").agg(F.count(F.lit(1)).alias("_n"))
    return grouped.agg(
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("duplicate_count")
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: position, name, type, missing values, distinct values and the row count.

    One pass computes the missing counts and the row count; one shuffle of (column, value) pairs
    computes all distinct counts. NULL counts as one distinct value when present, NaN as one.
    """
    schema = schema_table(df)
    wide = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(missing(f.name, f.dataType)).alias(f.name) for f in df.schema.fields],
    )
    missing_counts = wide.unpivot(["_rows"], df.columns, "column_name", "missing_count")
    distinct = distinct_values(df, df.columns)
    return (
        schema.join(missing_counts, "column_name")
        .join(distinct, "column_name", "left")
        .select(
            "position",
            "column_name",
            "data_type",
            F.col("missing_count").cast("long").alias("null_count"),
            F.coalesce(F.col("distinct_count"), F.lit(0)).cast("long").alias("distinct_count"),
            F.col("_rows").cast("long").alias("row_count"),
        )
    )
