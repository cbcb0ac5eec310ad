"""Jobs over the profile change feed: current profiles, point-in-time views, history."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import history as H
from starmart.operators.clean import drop_incomplete, parse_signup, reduce_users
from starmart.plans import sql_parts as Q
from starmart.plans.inputs import clean_rows, events, raw_export
from starmart.schema import SOURCE_COLUMNS, TRACKED_COLUMNS
from starmart.session import run_dir

AS_OF_DEFAULT = datetime.datetime(2026, 10, 1, 0, 0, 0)


def current_profiles(base: DataFrame, feed_events: DataFrame) -> DataFrame:
    """Latest change per user wins over the base rows; deletes remove users."""
    return H.apply_winners(base, H.winning_events(feed_events))


def upsert_user_profiles(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Apply the change feed to the clean users and replace the current user table (written
    under this run's folder unless ``table_dir`` is given); returns the stored table."""
    current = current_profiles(clean_rows(spark, data_dir), events(spark, data_dir))
    target = table_dir or run_dir(spark, "current-users")
    current.write.mode("overwrite").parquet(f"{target}/users_current")
    return spark.read.parquet(f"{target}/users_current")


def profile_as_of(
    spark: SparkSession, data_dir: str, at: datetime.datetime = AS_OF_DEFAULT
) -> DataFrame:
    """Every user's plan, status, device and country as they stood at ``at``."""
    winners = H.winning_events(events(spark, data_dir), until=at)
    current = H.apply_winners(clean_rows(spark, data_dir), winners)
    return current.select("user_id", "subscription_type", "subscription_status", "primary_device", "country")


def clean_with_export_time(spark: SparkSession, data_dir: str, columns: Sequence[str] = TRACKED_COLUMNS) -> DataFrame:
    """Clean users (user_id and ``columns``) with their latest export time (the start of their first
    history version)."""
    parsed = parse_signup(raw_export(spark, data_dir))
    reduced = reduce_users(drop_incomplete(parsed, SOURCE_COLUMNS))
    return reduced.where("_same").select(
        "user_id",
        *[F.col(f"_hi.{c}").alias(c) for c in columns],
        F.col("_hi._time").alias("exported_at"),
    )


def user_profile_history_scd2(
    spark: SparkSession, data_dir: str, table_dir: str | None = None
) -> DataFrame:
    """Type-2 history of plan, status, device and country; written as a table (replaced on
    rerun, so the same input gives the same table) and returned from storage."""
    history = H.profile_history(clean_with_export_time(spark, data_dir), events(spark, data_dir))
    target = table_dir or run_dir(spark, "history")
    history.write.mode("overwrite").parquet(f"{target}/user_profile_history")
    return spark.read.parquet(f"{target}/user_profile_history")


def status_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of (from, to) subscription status moves: export status, then each upsert's."""
    base = clean_rows(spark, data_dir).select("user_id", "subscription_status")
    return H.status_transitions(base, events(spark, data_dir), "subscription_status")


# Reference SQL (DuckDB) for the jobs above; see starmart.plans.sql_parts.

UPSERT_USER_PROFILES_SQL = f"""
WITH {Q.CLEAN_CTES}, {Q.EVENTS_CTES}, {Q.upserted('events')}
SELECT * FROM current_rows
"""

PROFILE_AS_OF_SQL = f"""
WITH {Q.CLEAN_CTES}, {Q.EVENTS_CTES},
counted AS (SELECT * FROM events WHERE changed_at <= TIMESTAMP '2026-10-01 00:00:00'),
{Q.upserted('counted')}
SELECT user_id, subscription_type, subscription_status, primary_device, country FROM current_rows
"""

STATUS_TRANSITION_COUNTS_SQL = f"""
WITH {Q.CLEAN_CTES}, {Q.EVENTS_CTES},
seq AS (
  SELECT user_id, 0 AS src, CAST(NULL AS TIMESTAMP) AS ts, CAST(NULL AS BIGINT) AS uid,
         subscription_status AS status FROM clean
  UNION ALL
  SELECT user_id, 1, changed_at, update_id, subscription_status FROM events WHERE op = 'upsert'),
pairs AS (
  SELECT lag(status) OVER (PARTITION BY user_id ORDER BY src, ts, uid) AS from_status,
         status AS to_status FROM seq)
SELECT from_status, to_status, count(*) AS transition_count FROM pairs
WHERE from_status IS NOT NULL AND to_status IS NOT NULL GROUP BY ALL
"""

_TRACKED = ", ".join(TRACKED_COLUMNS)

USER_PROFILE_HISTORY_SCD2_SQL = f"""
WITH {Q.CLEAN_CTES}, {Q.EVENTS_CTES},
seq AS (
  SELECT c.user_id, 0 AS src, l.exported_at AS ts, CAST(NULL AS BIGINT) AS uid, 'upsert' AS op,
         {", ".join("c." + c for c in TRACKED_COLUMNS)}
  FROM clean c JOIN (SELECT DISTINCT user_id, exported_at FROM latest) l USING (user_id)
  UNION ALL
  SELECT user_id, 1, changed_at, update_id, op, {_TRACKED} FROM events),
marked AS (
  SELECT *,
    lag(op) OVER w AS prev_op,
    {" AND ".join(f"lag({c}) OVER w IS NOT DISTINCT FROM {c}" for c in TRACKED_COLUMNS)} AS same_values
  FROM seq WINDOW w AS (PARTITION BY user_id ORDER BY src, ts, uid NULLS FIRST)),
bounds AS (
  SELECT *,
    op = 'upsert' AND (prev_op IS NULL OR prev_op = 'delete' OR NOT same_values) AS opens
  FROM marked
  WHERE (op = 'upsert' AND (prev_op IS NULL OR prev_op = 'delete' OR NOT same_values))
     OR (op = 'delete' AND prev_op IS NOT NULL AND prev_op <> 'delete')),
ends AS (
  SELECT *, lead(ts) OVER (PARTITION BY user_id ORDER BY src, ts, uid NULLS FIRST) AS valid_to FROM bounds)
SELECT user_id,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY src, ts, uid NULLS FIRST) AS INT) AS version,
       ts AS valid_from, valid_to, valid_to IS NULL AS is_current, {_TRACKED}
FROM ends WHERE opens
"""
