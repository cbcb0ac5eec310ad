"""Streaming processing of the profile change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.operators.history import apply_winners
from starmart.schema import PROFILE_COLUMNS, UPDATES_SCHEMA

LATE_AFTER = "72 hours"


def feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The change feed read as a stream of Parquet files under ``source``, op in lower case."""
    reader = spark.readStream.schema(UPDATES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source).withColumn("op", F.lower("op"))


def is_late(late_after: str = LATE_AFTER):
    """True when an event arrived more than ``late_after`` after it happened."""
    return F.col("received_at") > F.col("changed_at") + F.expr(f"INTERVAL {late_after}")


def start_profile_upserts(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    *,
    late_after: str = LATE_AFTER,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Apply the feed continuously: late events go to ``<table>/late/batch=<id>``; on-time
    events are reduced per micro-batch to each user's winning event (latest changed_at, then
    highest update_id), written to ``<table>/winners/batch=<id>``.

    Redeliveries cannot change a maximum, so no deduplication state is needed, and replaying a
    batch overwrites its own folders. ``current_table`` merges the winners into the base rows.
    """
    stream = feed_stream(spark, source, max_files_per_trigger)
    packed = F.struct("changed_at", "update_id", "op", *[F.col(c) for c in PROFILE_COLUMNS])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("_late", is_late(late_after))
        tagged.where("_late").drop("_late").write.mode("overwrite").parquet(
            f"{table}/late/batch={batch_id}"
        )
        winners = tagged.where(~F.col("_late")).groupBy("user_id").agg(F.max(packed).alias("_w"))
        winners.write.mode("overwrite").parquet(f"{table}/winners/batch={batch_id}")

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_table(spark: SparkSession, base: DataFrame, table: str) -> DataFrame:
    """Current user rows: the base rows with every user's overall winning event applied."""
    winners = spark.read.parquet(f"{table}/winners").groupBy("user_id").agg(F.max("_w").alias("_w"))
    return apply_winners(base, winners)


def late_events(spark: SparkSession, table: str) -> DataFrame:
    """Events set aside as late (one row per delivered copy)."""
    return spark.read.parquet(f"{table}/late").drop("batch")


def start_hourly_counts(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    *,
    late_after: str = LATE_AFTER,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Count distinct on-time events per hour of changed_at and op as the feed streams in.

    Redeliveries are dropped by update_id (deduplication state), late events are counted apart
    per hour. The hourly aggregation runs in update mode; each micro-batch writes the changed
    counts to ``<table>/counts/batch=<id>`` and ``hourly_counts`` keeps the newest per window.
    """
    stream = feed_stream(spark, source, max_files_per_trigger).dropDuplicates(["update_id"])
    counted = stream.groupBy(
        F.window("changed_at", "1 hour").alias("w"), "op", is_late(late_after).alias("late")
    ).agg(F.count(F.lit(1)).alias("event_count"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "op",
            "late",
            "event_count",
            F.lit(batch_id).cast("long").alias("_batch"),
        ).write.mode("overwrite").parquet(f"{table}/counts/batch={batch_id}")

    writer = (
        counted.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def hourly_counts(spark: SparkSession, table: str, *, late: bool = False) -> DataFrame:
    """Newest count per (hour, op) of on-time (or, with ``late``, late) events."""
    counts = spark.read.parquet(f"{table}/counts").where(F.col("late") == F.lit(late))
    return counts.groupBy("window_start", "window_end", "op").agg(
        F.max_by("event_count", "_batch").alias("event_count")
    )
