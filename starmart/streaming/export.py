"""Streaming ingestion of the raw user export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.operators.clean import drop_incomplete, parse_signup, reduce_users
from starmart.schema import RAW_COLUMNS, RAW_SCHEMA, SOURCE_COLUMNS


def export_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw export read as a stream of Parquet files arriving under ``source`` (a folder or a
    glob), with the declared schema."""
    reader = spark.readStream.schema(RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source).select(*RAW_COLUMNS)


def start_export_dedup(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append each first occurrence of a raw row to ``output``; drop later repeats.

    Rows are keyed by a SHA-256 fingerprint of all 19 columns (NULL and NaN included), so the
    deduplication state holds 32 bytes per distinct row rather than the row itself. The file
    sink and the checkpoint make the output exactly-once across restarts.
    """
    rows = export_stream(spark, source, max_files_per_trigger)
    exact = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    key = F.unhex(F.sha2(F.to_json(F.struct(*RAW_COLUMNS), exact), 256))
    deduped = rows.withColumn("_row_key", key).dropDuplicates(["_row_key"]).drop("_row_key")
    writer = (
        deduped.writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_clean_ingest(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep a clean current user table under ``table`` as export files arrive.

    The per-user state of the cleaning rules (see ``reduce_users``: the greatest row at the latest
    export time, and digests that tell whether it is the only one) is a streaming aggregation held in
    the state store; each micro-batch emits the users it changed, written as ``<table>/changes/batch=<id>``. ``clean_table`` reads the
    newest state of every user and keeps users whose latest export is one distinct row, so a
    later batch can replace a user's row or remove the user, and replays never double count.
    """
    rows = export_stream(spark, source, max_files_per_trigger)
    state = reduce_users(drop_incomplete(parse_signup(rows), SOURCE_COLUMNS))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/changes/batch={batch_id}")

    writer = (
        state.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def clean_table(spark: SparkSession, table: str) -> DataFrame:
    """The current clean rows of a table kept by ``start_clean_ingest``.

    A batch holds each user once, so users are only brought together when there are several batches.
    """
    users = spark.read.parquet(f"{table}/changes")
    if users.select("batch").distinct().count() > 1:
        newest = users.groupBy("user_id").agg(F.max_by(F.struct("_hi", "_same"), "batch").alias("_s"))
        users = newest.select("user_id", "_s.*")
    values = [c for c in SOURCE_COLUMNS if c != "user_id"]
    return users.where("_same").select("user_id", *[F.col(f"_hi.{c}").alias(c) for c in values])
