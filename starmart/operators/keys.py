"""Surrogate keys and key lookups.

Gap-free numbering is the one operation here that a plain ``row_number()`` over an unpartitioned
window would push through a single task. ``number_rows`` instead range-partitions on the full
sort order (sample-based bounds, so a hot value of a leading column is split across tasks), sorts
each partition, tags rows with their partition and position, writes that once to the shared
checkpoint folder and adds per-partition offsets taken from a table with one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starmart.session import materialize, scratch_path

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str,
    *,
    group_by: Sequence[str] = (),
    start: int = 1,
    partitions: int | None = None,
    label: str = "numbered",
    return_total: bool = False,
):
    """Number rows ``start, start+1, ...`` with no gaps in the given order.

    ``order_by`` must be a total order (end it with a unique key) for the result to be
    repeatable. With ``group_by`` the numbering restarts in each group; that form is meant for a
    small, known set of groups, because the offsets table has one row per partition and group.

    Rows are range-partitioned into ``partitions`` parts (default: the session's shuffle
    partitions); the position-tagged rows are written once to the checkpoint folder, so the counts
    and the numbers come from the same materialized rows and a lost executor cannot make them
    disagree. The offsets are broadcast, so the rows are not shuffled again for them.
    """
    spark = df.sparkSession
    keys = [F.col(g) for g in group_by] + [_as_col(c) for c in order_by]
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n_parts, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    path = scratch_path(spark, label)
    ranged.write.mode("errorifexists").parquet(path)
    stored = spark.read.schema(ranged.schema).parquet(path)

    stored = stored.withColumns(
        {
            "_pid": F.shiftrightunsigned("_mid", _POSITION_BITS),
            "_pos": F.col("_mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)),
        }
    )
    counts = stored.groupBy("_pid", *group_by).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")
    )
    before = Window.partitionBy(*group_by).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))

    side = offsets.select(
        F.col("_pid").alias("_o_pid"),
        *[F.col(g).alias(f"_o_{g}") for g in group_by],
        "_off",
        "_first",
    )
    cond = [stored["_pid"] == side["_o_pid"]] + [
        stored[g].eqNullSafe(side[f"_o_{g}"]) for g in group_by
    ]
    numbered = stored.join(F.broadcast(side), on=cond).select(
        *[stored[c] for c in df.columns],
        (F.col("_off") + F.col("_pos") - F.col("_first") + F.lit(start))
        .cast("long")
        .alias(name),
    )
    if return_total:
        total = offsets.agg(F.sum("_n")).first()[0] or 0
        return numbered, int(total)
    return numbered


def assign_keys(
    df: DataFrame, order_by: Sequence[Column | str], name: str, *, start: int = 1
) -> DataFrame:
    """Surrogate key ``name`` = 1..n (or from ``start``) in natural-key order, placed first."""
    numbered = number_rows(df, order_by, name, start=start, label=f"keys-{name}")
    return numbered.select(name, *df.columns)


def lookup_key(
    df: DataFrame,
    dim: DataFrame,
    on: dict[str, str],
    key: str,
    *,
    normalize=None,
) -> DataFrame:
    """Left-join a dimension to fetch its key; a miss gives NULL and keeps the row.

    ``on`` maps row columns to dimension columns. Matching is NULL-safe so a NULL attribute finds
    the dimension member built from it. ``normalize`` (for example ``fold``) is applied to both
    sides before comparing; the dimension is reduced to one key per normalized value first, so a
    lookup can never multiply rows.
    """
    norm = normalize or (lambda c: c)
    dim_side = dim.select(
        F.col(key).alias("_key"),
        *[norm(F.col(d)).alias(f"_k{i}") for i, d in enumerate(on.values())],
    )
    if normalize is not None:
        dim_side = dim_side.groupBy(*[f"_k{i}" for i in range(len(on))]).agg(
            F.min("_key").alias("_key")
        )
    cond = [
        norm(df[src]).eqNullSafe(dim_side[f"_k{i}"]) for i, src in enumerate(on.keys())
    ]
    return df.join(dim_side, on=cond, how="left").select(
        *[df[c] for c in df.columns], F.col("_key").alias(key)
    )


def encode_foreign_key(
    df: DataFrame,
    column: str,
    lookup: DataFrame,
    out: str,
    *,
    id_col: str = "id",
    name_col: str = "name",
) -> DataFrame:
    """Replace ``column`` by the lookup id of its exact value, failing on a value with no id.

    The job raises an error naming the column and the value; a NULL value gives a NULL id.
    """
    side = lookup.select(F.col(name_col).alias("_name"), F.col(id_col).alias("_id"))
    joined = df.join(side, df[column] == side["_name"], "left")
    checked = F.when(
        F.col("_id").isNull() & df[column].isNotNull(),
        F.raise_error(F.concat(F.lit(f"no id for {column} value: "), df[column])),
    ).otherwise(F.col("_id"))
    return joined.select(*[df[c] for c in df.columns if c != column], checked.alias(out))


def number_within(
    df: DataFrame,
    key: str,
    order_by: Sequence[Column | str],
    name: str,
    *,
    partitions: int | None = None,
) -> DataFrame:
    """Number rows 1..n within each (non-NULL) ``key`` in the given total order.

    Unlike a window partitioned by the key, no task ever holds all rows of one key: rows are
    range-partitioned on (key, order), so a key holding a third of all rows spans many
    partitions. Each partition reports (partition, key, count, first position); a key's offset
    in a partition is the count of its rows in earlier partitions, taken by a window over that
    small table (at most one row per partition a key touches).
    """
    spark = df.sparkSession
    order = [_as_col(c) for c in order_by]
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n_parts, F.col(key), *order)
        .sortWithinPartitions(F.col(key), *order)
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    path = scratch_path(spark, f"within-{name}")
    ranged.write.mode("errorifexists").parquet(path)
    stored = spark.read.schema(ranged.schema).parquet(path).withColumns(
        {
            "_pid": F.shiftrightunsigned("_mid", _POSITION_BITS),
            "_pos": F.col("_mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)),
        }
    )
    counts = stored.groupBy("_pid", key).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")
    )
    before = Window.partitionBy(key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).select(
        F.col("_pid").alias("_o_pid"), F.col(key).alias("_o_key"), "_off", "_first"
    )
    joined = stored.join(
        offsets, (stored["_pid"] == offsets["_o_pid"]) & (stored[key] == offsets["_o_key"])
    )
    return joined.select(
        *[stored[c] for c in df.columns],
        (F.col("_off") + F.col("_pos") - F.col("_first") + F.lit(1)).cast("long").alias(name),
    )


def with_previous(df: DataFrame, key: str, position: str, cols: Sequence[str], prefix: str = "_prev_") -> DataFrame:
    """Add the values of ``cols`` from the row at ``position - 1`` of the same ``key`` (NULL for
    the first). A join on (key, position), unique per row, so it balances however rows are
    spread over keys."""
    prev = df.select(
        F.col(key).alias("_p_key"),
        (F.col(position) + F.lit(1)).alias("_p_pos"),
        *[F.col(c).alias(f"{prefix}{c}") for c in cols],
    )
    cond = (df[key] == prev["_p_key"]) & (df[position] == prev["_p_pos"])
    return df.join(prev, cond, "left").drop("_p_key", "_p_pos")


def store_in_order(df: DataFrame, key: str, order_by: Sequence[Column | str], label: str) -> DataFrame:
    """Write the rows with a non-NULL ``key``, sorted by key and order over range partitions, and read
    them back with their partition ``_pid`` and their place ``_mid``, which rises over the whole table.

    A key with very many rows spans several partitions, so no task sorts all of them.
    """
    spark = df.sparkSession
    keys = [F.col(key), *map(_as_col, order_by)]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.where(F.col(key).isNotNull()).repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
    stored = materialize(ranged.withColumn("_mid", F.monotonically_increasing_id()), label)
    return stored.withColumn("_pid", F.shiftrightunsigned("_mid", _POSITION_BITS))


def within_partition(key: str) -> WindowSpec:
    """The rows of one key in one partition of a table from ``store_in_order``, in order."""
    return Window.partitionBy("_pid", key).orderBy("_mid")


def with_row_before(rows: DataFrame, stored: DataFrame, key: str, cols: Sequence[str], name: str) -> DataFrame:
    """Add the struct ``name`` of ``cols`` from the row before of the same key (NULL for the first).

    ``rows`` are all rows of some keys of ``stored``, a table from ``store_in_order``. Rows are compared
    within their partition; what precedes a partition is the last row of the one before, and there are
    no more of those than partitions.
    """
    last = stored.groupBy("_pid").agg(F.max("_mid").alias("_mid")).select("_mid")
    last = stored.join(F.broadcast(last), "_mid").select(
        F.lead("_pid").over(Window.orderBy("_pid")).alias("_pid"),
        F.col(key).alias("_last_key"),
        F.struct(*cols).alias("_last"),
    )
    before = F.lag(F.struct(*cols)).over(within_partition(key))
    joined = rows.withColumn(name, before).join(F.broadcast(last), "_pid", "left")
    carried = F.when(F.col("_last_key") == F.col(key), F.col("_last"))
    return joined.withColumn(name, F.coalesce(name, carried)).drop("_last_key", "_last")


def spanning_keys(stored: DataFrame, key: str) -> DataFrame:
    """Keys of a table from ``store_in_order`` whose rows lie in more than one partition."""
    ends = stored.groupBy("_pid").agg(F.min(key).alias("_first"), F.max(key).alias(key))
    following = F.lead("_first").over(Window.orderBy("_pid"))
    return ends.withColumn("_next", following).where(F.col(key) == F.col("_next")).select(key).distinct()
