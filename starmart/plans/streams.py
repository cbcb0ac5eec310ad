"""Streaming jobs run over the stored tables: each table file is the stream's source, the job
runs until all available input is processed, and the final table is returned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.plans import sql_parts as Q
from starmart.plans.inputs import clean_rows
from starmart.session import run_dir
from starmart.streaming import export as E
from starmart.streaming import feed as FD


def _source(data_dir: str, name: str) -> str:
    """The table as a stream source: a glob naming exactly ``<name>.parquet`` (a file or a
    folder of files), since a stream source must be a folder or a pattern."""
    return f"{data_dir.rstrip('/')}/{{{name}.parquet}}"


def streaming_export_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw export as a stream; the appended output table."""
    out = run_dir(spark, "stream-dedup")
    q = E.start_export_dedup(spark, _source(data_dir, "user_behaviour_raw"), f"{out}/rows", f"{out}/_checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{out}/rows")


def restartable_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the clean user table current from the export read as a stream; the final table."""
    out = run_dir(spark, "stream-clean")
    q = E.start_clean_ingest(spark, _source(data_dir, "user_behaviour_raw"), f"{out}/table", f"{out}/_checkpoint")
    q.awaitTermination()
    return E.clean_table(spark, f"{out}/table")


def streaming_profile_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed as a stream, late events set aside; the final current table."""
    out = run_dir(spark, "stream-upserts")
    q = FD.start_profile_upserts(spark, _source(data_dir, "profile_updates"), f"{out}/table", f"{out}/_checkpoint")
    q.awaitTermination()
    return FD.current_table(spark, clean_rows(spark, data_dir), f"{out}/table")


def streaming_updates_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly counts of on-time change events per op from the feed read as a stream."""
    out = run_dir(spark, "stream-hourly")
    q = FD.start_hourly_counts(spark, _source(data_dir, "profile_updates"), f"{out}/table", f"{out}/_checkpoint")
    q.awaitTermination()
    return FD.hourly_counts(spark, f"{out}/table")


# Reference SQL (DuckDB) for the jobs above; see starmart.plans.sql_parts.

STREAMING_EXPORT_DEDUP_SQL = "SELECT DISTINCT * FROM user_behaviour_raw"

RESTARTABLE_EXPORT_INGEST_SQL = f"WITH {Q.CLEAN_CTES} SELECT * FROM clean"

STREAMING_PROFILE_UPSERTS_SQL = f"""
WITH {Q.CLEAN_CTES}, {Q.EVENTS_CTES},
on_time AS (SELECT * FROM events WHERE received_at <= changed_at + INTERVAL 72 HOUR),
{Q.upserted('on_time')}
SELECT * FROM current_rows
"""

STREAMING_UPDATES_PER_HOUR_SQL = f"""
WITH {Q.EVENTS_CTES}
SELECT date_trunc('hour', changed_at) AS window_start,
       date_trunc('hour', changed_at) + INTERVAL 1 HOUR AS window_end, op, count(*) AS event_count
FROM events WHERE received_at <= changed_at + INTERVAL 72 HOUR GROUP BY ALL
"""
