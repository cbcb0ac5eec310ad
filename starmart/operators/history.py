"""Change-feed processing: latest-wins upserts, point-in-time views, type-2 history, transitions.

Winners per user are mergeable aggregates (``max`` of a struct led by the change time), so the
feed is combined map-side before the shuffle. History and transitions need each user's events in
order: all sequences are sorted once over range partitions and neighbours are compared within those, so
a hot user is spread over many tasks.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import parse_day
from starmart.operators.keys import spanning_keys, store_in_order, with_row_before, within_partition
from starmart.schema import PROFILE_COLUMNS, SOURCE_COLUMNS, TRACKED_COLUMNS


def distinct_events(updates: DataFrame) -> DataFrame:
    """One event per update_id (redeliveries are exact copies), op folded to lower case."""
    return updates.dropDuplicates(["update_id"]).withColumn("op", F.lower(F.col("op")))


def winning_events(events: DataFrame, *, until: datetime.datetime | None = None) -> DataFrame:
    """Per user the winning event: latest changed_at, ties by the higher update_id.

    ``until`` keeps only events changed at or before that moment. Output: user_id and a struct
    ``_w`` with changed_at, update_id, op and the 17 profile values.
    """
    if until is not None:
        moment = F.lit(until.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
        events = events.where(F.col("changed_at") <= moment)
    packed = F.struct(
        "changed_at", "update_id", "op", *[F.col(c) for c in PROFILE_COLUMNS]
    )
    return events.groupBy("user_id").agg(F.max(packed).alias("_w"))


def apply_winners(base: DataFrame, winners: DataFrame) -> DataFrame:
    """Current user rows: the base row when no event, the winning upsert's values otherwise;
    users whose winner is a delete are absent. updated_at is the winner's changed_at (NULL for
    untouched base rows). The event's signup text is parsed like the export's."""
    joined = base.alias("b").join(winners.alias("w"), "user_id", "full_outer")
    has_event = F.col("w._w").isNotNull()
    keep = ~has_event | (F.col("w._w.op") == "upsert")

    def pick(c: str) -> Column:
        event_value = F.col(f"w._w.{c}")
        if c == "signup_date":
            event_value = parse_day(event_value)
        return F.when(has_event, event_value).otherwise(F.col(f"b.{c}")).alias(c)

    return joined.where(keep).select(
        "user_id",
        *[pick(c) for c in PROFILE_COLUMNS],
        F.when(has_event, F.col("w._w.changed_at")).alias("updated_at"),
    ).select(*SOURCE_COLUMNS, "updated_at")


def _ordered_sequence(
    base: DataFrame | None, events: DataFrame, cols: Sequence[str], base_time: str | None
) -> DataFrame:
    """Base rows first, then events by (changed_at, update_id), as one sequence per user."""
    ev = events.select(
        "user_id",
        F.lit(1).alias("_src"),
        F.col("changed_at").alias("_ts"),
        F.col("update_id").alias("_uid"),
        "op",
        *cols,
    )
    if base is None:
        return ev
    b = base.select(
        "user_id",
        F.lit(0).alias("_src"),
        F.col(base_time).cast("timestamp_ntz").alias("_ts")
        if base_time
        else F.lit(None).cast("timestamp_ntz").alias("_ts"),
        F.lit(None).cast("long").alias("_uid"),
        F.lit("upsert").alias("op"),
        *cols,
    )
    return b.unionByName(ev)


def _opens_and_closes(prev_op: Column, same: Column) -> tuple[Column, Column]:
    opens = (F.col("op") == "upsert") & (prev_op.isNull() | (prev_op == "delete") | ~same)
    closes = (F.col("op") == "delete") & prev_op.isNotNull() & (prev_op != "delete")
    return opens, closes


def profile_history(
    base: DataFrame, events: DataFrame, tracked: Sequence[str] = TRACKED_COLUMNS
) -> DataFrame:
    """Type-2 history of the tracked columns per user.

    ``base`` holds user_id, the tracked columns and ``exported_at`` (the first version's start);
    ``events`` are distinct events with lower-case op. Per user the sequence is the base row,
    then events by (changed_at, update_id). An upsert opens a version when nothing is open (no
    earlier element, or the previous element is a delete) or when its values differ NULL-safely
    from the previous element's, which always equal the open version's. A delete closes the open
    version. A version ends at the next opening or closing element.

    Sequences are sorted once, over range partitions, so a user with a huge share of the events is never
    one task's sort. Versions are then counted and ended within partitions; users whose events lie in
    several get what the other partitions add from a small table.
    """
    order = ["_src", "_ts", "_uid"]
    seq = store_in_order(_ordered_sequence(base, events, tracked, "exported_at"), "user_id", order, "history-sequence")

    def bounds(rows: DataFrame) -> DataFrame:
        rows = with_row_before(rows, seq, "user_id", ["op", *tracked], "_prev")
        same = F.lit(True)
        for c in tracked:
            same = same & F.col(f"_prev.{c}").eqNullSafe(F.col(c))
        opens, closes = _opens_and_closes(F.col("_prev.op"), same)
        return rows.withColumns({"_open": opens, "_close": closes}).where(F.col("_open") | F.col("_close"))

    spread = bounds(seq.join(F.broadcast(spanning_keys(seq, "user_id")), "user_id", "left_semi"))
    parts = spread.groupBy("_pid", "user_id").agg(
        F.count_if("_open").alias("_opened"), F.min(F.struct("_mid", "_ts")).alias("_first")
    )
    by_part = Window.partitionBy("user_id").orderBy("_pid")
    others = parts.select(
        "_pid",
        "user_id",
        F.sum("_opened").over(by_part.rowsBetween(Window.unboundedPreceding, -1)).alias("_earlier"),
        F.lead("_first").over(by_part).alias("_later"),
    )
    here = within_partition("user_id")
    version = F.count_if("_open").over(here.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ended = bounds(seq).withColumns({"_version": version, "_next": F.lead(F.struct("_mid", "_ts")).over(here)})
    versions = ended.where(F.col("_open")).join(F.broadcast(others), ["_pid", "user_id"], "left")
    return versions.select(
        "user_id",
        (F.col("_version") + F.coalesce("_earlier", F.lit(0))).cast("int").alias("version"),
        F.col("_ts").alias("valid_from"),
        F.coalesce("_next", "_later")["_ts"].alias("valid_to"),
        *tracked,
    ).select("user_id", "version", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"), *tracked)


def status_transitions(base: DataFrame, events: DataFrame, column: str) -> DataFrame:
    """Counts of consecutive (from, to) values of ``column`` per user: the base value first,
    then each upsert's value in order. Pairs with a NULL side are skipped. Sequences are
    sorted over range partitions, so no task sorts one user's whole sequence."""
    upserts = events.where(F.col("op") == "upsert")
    order = ["_src", "_ts", "_uid"]
    seq = _ordered_sequence(base, upserts, [column], None)
    seq = store_in_order(seq.select("user_id", *order, column), "user_id", order, "status-sequence")
    pairs = with_row_before(seq, seq, "user_id", [column], "_prev").select(
        F.col(f"_prev.{column}").alias("from_status"), F.col(column).alias("to_status")
    )
    return (
        pairs.where(F.col("from_status").isNotNull() & F.col("to_status").isNotNull())
        .groupBy("from_status", "to_status")
        .agg(F.count(F.lit(1)).alias("transition_count"))
    )
