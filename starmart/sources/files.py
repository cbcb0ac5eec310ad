"""File sources and sinks."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Marker written for NULL in CSV files, so that an empty string stays an empty string.
CSV_NULL = "\\N"


# Stands before texts that would otherwise be read as NULL, and before texts that begin like those.
CSV_ESCAPE = "\\"


# Cell texts that spreadsheets and data tools write for a missing value.
MISSING_MARKERS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

# Quotes are escaped by doubling, backslashes are plain characters and outer spaces belong to the value.
CSV_DIALECT = {
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _marked(column: str, null_value: str) -> Column:
    bare = F.regexp_replace(column, r"^\\+", "")
    same = bare == null_value.lstrip(CSV_ESCAPE)
    return F.when(same & F.col(column).endswith(null_value), F.concat(F.lit(CSV_ESCAPE), column)).otherwise(F.col(column))


def _unmarked(column: str, null_value: str) -> Column:
    bare = F.regexp_replace(column, r"^\\+", "")
    same = (bare == null_value.lstrip(CSV_ESCAPE)) & F.col(column).endswith(CSV_ESCAPE + null_value)
    return F.when(same, F.expr(f"substring(`{column}`, 2)")).otherwise(F.col(column))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table ``<data_dir>/<name>.parquet`` (a file or a folder of files)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str | None = None,
    *,
    na_values: Sequence[str] = (),
    null_value: str = CSV_NULL,
    multi_line: bool = True,
) -> DataFrame:
    """Read a headered CSV file or folder.

    A file whose values may hold line breaks is read by one task; where none do, ``multi_line=False``
    lets Spark split large files. With ``schema`` no inference pass runs. Otherwise types are inferred (an extra scan). Quotes
    are escaped by doubling, values keep their outer spaces, fields may span lines, and
    ``na_values`` (for example 'NA', 'None') become NULL in text columns before any cast.
    """
    reader = spark.read.options(
        header=True,
        multiLine=multi_line,
        nullValue=null_value,
        emptyValue="",
        mode="FAILFAST",
        **CSV_DIALECT,
    )
    if schema is None:
        df = reader.option("inferSchema", True).csv(path)
    else:
        df = reader.schema(schema).csv(path)
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    df = df.withColumns({c: _unmarked(c, null_value) for c in text})
    if na_values:
        df = df.withColumns(
            {c: F.when(F.col(c).isin(*na_values), F.lit(None)).otherwise(F.col(c)) for c in text}
        )
    return df


def read_text_csv(
    spark: SparkSession,
    path: str,
    rename: Callable[[Sequence[str]], list[str]] = list,
    missing: Sequence[str] = MISSING_MARKERS,
) -> DataFrame:
    """Read a headered CSV file or folder from elsewhere with every value as text.

    ``rename`` turns the headers, as they stand in the file, into column names (and may fail on a
    collision, which Spark would otherwise hide behind made-up names). Cells that hold exactly one of
    ``missing`` become NULL; all others arrive unchanged, except that in a file whose rows end with a
    carriage return and a line feed, such breaks within a value lose the carriage return. Fails if the
    files' headers differ.
    """
    reader = spark.read.options(multiLine=True, mode="FAILFAST", **CSV_DIALECT)
    first = reader.option("header", False).csv(path).first()
    headers = [h or "" for h in first]
    names = rename(headers)
    schema = T.StructType([T.StructField(h, T.StringType()) for h in headers])
    rows = reader.options(header=True, enforceSchema=False).schema(schema).csv(path).toDF(*names)
    return rows.select(*[F.when(~F.col(c).isin(*missing), F.col(c)).alias(c) for c in names])


def write_csv(df: DataFrame, path: str, *, mode: str = "overwrite", null_value: str = CSV_NULL) -> None:
    """Write a headered CSV folder that ``read_csv`` reads back unchanged.

    Every text value is quoted (commas, quotes, tabs and line breaks survive), outer spaces are
    kept, an empty string is written as "" and NULL as ``null_value``. A text that equals the
    marker is written with an escape before it.
    """
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    df = df.withColumns({c: _marked(c, null_value) for c in text})
    (
        df.write.mode(mode)
        .options(
            header=True,
            quoteAll=True,
            nullValue=null_value,
            emptyValue='""',
            dateFormat="yyyy-MM-dd",
            encoding="UTF-8",
            **CSV_DIALECT,
        )
        .csv(path)
    )
