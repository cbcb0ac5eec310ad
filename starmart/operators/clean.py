"""Cleaning: header normalization, completeness, repeats, latest export per user, quarantine.

Per-user reduction is done with mergeable aggregates (``max``/``min`` of a struct led by the
export time), so rows are combined map-side before the shuffle and a user with very many rows
never lands whole in one task.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.dates import parse_day
from starmart.schema import HOURS, SOURCE_COLUMNS


def normalized_names(headers: Sequence[str]) -> list[str]:
    """Lower-case headers with each space turned into '_' (outer spaces too: no trimming).

    Fails with an error naming both headers when two of them normalize to the same name.
    """
    seen: dict[str, str] = {}
    names = []
    for c in headers:
        new = re.sub(" ", "_", c.lower())
        if new in seen:
            raise ValueError(
                f"column names {seen[new]!r} and {c!r} both normalize to {new!r}"
            )
        seen[new] = c
        names.append(new)
    return names


def normalize_column_names(df: DataFrame) -> DataFrame:
    """The same rows under normalized column names."""
    return df.toDF(*normalized_names(df.columns))


def missing(c: Column | str, dtype: T.DataType) -> Column:
    """NULL, or NaN for floating-point columns. The empty string is a value."""
    col = F.col(c) if isinstance(c, str) else c
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def complete(df: DataFrame, cols: Sequence[str] | None = None) -> Column:
    """True when none of ``cols`` (default: all) is missing."""
    types = {f.name: f.dataType for f in df.schema.fields}
    checks = [~missing(c, types[c]) for c in (cols or df.columns)]
    out = checks[0]
    for c in checks[1:]:
        out = out & c
    return out


def drop_incomplete(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Keep rows with no missing value (NULL or NaN) in ``cols`` (default: all columns)."""
    return df.where(complete(df, cols))


def dedup_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row over all columns; NULLs equal each other and NaN equals NaN."""
    return df.dropDuplicates()


def event_micros(c: str) -> Column:
    """Time since 1970-01-01 of a zone-less timestamp, as a day-time interval.

    The difference of two TIMESTAMP_NTZ values involves no session time zone, and intervals are
    ordered and can be negated, which the per-user reductions rely on.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.col(c) - epoch


def latest_per_key(
    df: DataFrame, key: str, time_col: str, tie_cols: Sequence[str]
) -> DataFrame:
    """One row per key: the latest ``time_col``; among ties the least ``tie_cols`` tuple.

    Ties compare in column order, ascending, NULL first, text by code point, NaN above all other
    doubles (Spark's ordering). Computed as ``min`` of (−time, row) per key: one partial and one
    final aggregation, no window over the key.
    """
    best = F.min(
        F.struct(
            (-event_micros(time_col)).alias("_t"),
            *[F.col(c) for c in tie_cols],
            F.col(time_col).alias("_time"),
        )
    ).alias("_best")
    reduced = df.groupBy(key).agg(best)
    return reduced.select(
        key,
        *[F.col(f"_best.{c}").alias(c) for c in tie_cols],
        F.col("_best._time").alias(time_col),
    ).select(*df.columns)


def parse_signup(df: DataFrame, column: str = "signup_date") -> DataFrame:
    """Replace the signup text by its date (NULL when it names no valid day)."""
    return df.withColumn(column, parse_day(column))


def row_digest(cols: Sequence[str]) -> Column:
    """A 128-bit digest of a row, equal for rows whose ``cols`` are equal (NULL equals NULL, NaN
    equals NaN). Stands for the row where rows are only compared, so that they are not shuffled
    whole. A NULL does not change a hash, so the digest covers which columns are NULL too."""
    holes = F.concat(*[F.when(F.col(c).isNull(), F.lit("1")).otherwise(F.lit("0")) for c in cols])
    return F.struct(F.xxhash64(holes, *cols).alias("a"), F.xxhash64(F.lit("b"), holes, *cols).alias("b"))


def reduce_users(complete_rows: DataFrame) -> DataFrame:
    """Per user, the latest export's rows reduced to the greatest row and whether it is the only one.

    Input: complete, date-parsed rows with ``exported_at``. ``_same`` is true when the least and
    greatest digest at the latest time are equal, i.e. the latest export holds one distinct row. Only
    rows of one user are compared, for which half a digest (64 bits) is enough.
    """
    values = [c for c in SOURCE_COLUMNS if c != "user_id"]
    t = event_micros("exported_at")
    reduced = complete_rows.withColumn("_digest", row_digest(values)["a"]).groupBy("user_id").agg(
        F.max(F.struct(t.alias("_t"), *values, F.col("exported_at").alias("_time"))).alias("_hi"),
        F.max(F.struct(t.alias("_t"), "_digest")).alias("_most"),
        F.min(F.struct((-t).alias("_t"), "_digest")).alias("_least"),
    )
    return reduced.select("user_id", "_hi", (F.col("_most._digest") == F.col("_least._digest")).alias("_same"))


def clean_users(raw: DataFrame, *, with_conflicts: bool = False):
    """Clean a raw export into one valid row per user.

    1. signup_date: outer white space removed; yyyy-MM-dd, yyyy/MM/dd or yyyy-MM-dd HH:mm:ss
       naming a real day becomes that date, anything else NULL.
    2. Rows with a NULL in any of the 18 source columns, or NaN hours, are dropped.
    3. Exact repeats are dropped, 4. only rows at each user's latest export time are kept, and
    5. a user whose latest export still has two different rows is dropped as a conflict.

    Steps 3-5 are one aggregation per user (see ``reduce_users``). With ``with_conflicts`` the
    conflicting users (user_id, exported_at, distinct rows at that time = 2 or more) are returned
    too (user_id and the latest export time), for reporting.
    """
    parsed = parse_signup(raw.select(*SOURCE_COLUMNS, "exported_at"))
    rows = drop_incomplete(parsed, SOURCE_COLUMNS)
    reduced = reduce_users(rows)
    values = [c for c in SOURCE_COLUMNS if c != "user_id"]
    clean = reduced.where("_same").select(
        "user_id", *[F.col(f"_hi.{c}").alias(c) for c in values]
    )
    if not with_conflicts:
        return clean
    conflicts = reduced.where("NOT _same").select(
        "user_id", F.col("_hi._time").alias("exported_at")
    )
    return clean, conflicts


def clean_and_conflicts(raw: DataFrame) -> DataFrame:
    """Both outcomes of the cleaning rules in one DataFrame, for a single partitioned write.

    ``outcome`` is 'clean' for the one valid row of a user and 'conflict' for a user whose
    latest export holds two or more different rows (those rows carry the greatest of them).
    """
    parsed = parse_signup(raw.select(*SOURCE_COLUMNS, "exported_at"))
    reduced = reduce_users(drop_incomplete(parsed, SOURCE_COLUMNS))
    values = [c for c in SOURCE_COLUMNS if c != "user_id"]
    return reduced.select(
        "user_id",
        *[F.col(f"_hi.{c}").alias(c) for c in values],
        F.col("_hi._time").alias("exported_at"),
        F.when(F.col("_same"), F.lit("clean")).otherwise(F.lit("conflict")).alias("outcome"),
    )


QUARANTINE_REASONS = ["missing_value", "bad_date", "out_of_range"]


def quarantine_reason(df: DataFrame) -> Column:
    """The first rule a raw row breaks, or NULL when it passes.

    missing_value: NULL in any source column, or NaN hours. bad_date: signup text that is not a
    valid day. out_of_range: age outside 0..120, rating outside 1..5, a flag other than 0 or 1,
    or negative months inactive, hours, playlists or skips.
    """
    bad_range = (
        ~F.col("age").between(0, 120)
        | ~F.col("music_suggestion_rating_1_to_5").between(1, 5)
        | ~F.col("inactive_3_months_flag").isin(0, 1)
        | (F.col("months_inactive") < 0)
        | (F.col(HOURS) < 0)
        | (F.col("playlists_created") < 0)
        | (F.col("avg_skips_per_day") < 0)
    )
    return (
        F.when(~complete(df, SOURCE_COLUMNS), F.lit("missing_value"))
        .when(parse_day("signup_date").isNull(), F.lit("bad_date"))
        .when(bad_range, F.lit("out_of_range"))
    )
