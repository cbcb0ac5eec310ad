"""Erasing users who asked for it from every stored table that holds their data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import history as H
from starmart.operators.sample import split_exact
from starmart.plans import sql_parts as Q
from starmart.plans.changes import clean_with_export_time
from starmart.plans.inputs import HOLDOUT_FRACTION, SPLIT_SEED, change_feed, events, raw_export
from starmart.plans.normalized import main_set, relational_model
from starmart.schema import SOURCE_COLUMNS, TRACKED_COLUMNS
from starmart.session import materialize, run_dir
from starmart.sources.versions import purge_old_versions, read_current, replace_tables

# The stored tables with rows of single users: raw export, change feed, both split sets, the relational
# model's users and the profile history.
USER_STORES = ["export", "feed", "main", "holdout", "users", "history"]

# Table of what was removed so far: user_id, store, removed_rows.
CERTIFICATE = "erased_rows"


def store_user_tables(spark: SparkSession, data_dir: str, root: str) -> None:
    """Store every table that holds users' data under ``root``. The export is cleaned once for all."""
    values = [c for c in SOURCE_COLUMNS if c != "user_id"]
    clean = materialize(clean_with_export_time(spark, data_dir, values), "clean-users")
    labelled = split_exact(clean.select(*SOURCE_COLUMNS), "user_id", fraction=HOLDOUT_FRACTION, seed=SPLIT_SEED)
    main = main_set(labelled)
    first_versions = clean.select("user_id", *TRACKED_COLUMNS, "exported_at")
    replace_tables(
        spark,
        root,
        {
            "export": raw_export(spark, data_dir),
            "feed": change_feed(spark, data_dir),
            "main": main,
            "holdout": labelled.where("split = 'holdout'").drop("split"),
            "users": relational_model(main)["users"],
            "history": H.profile_history(first_versions, events(spark, data_dir)),
            CERTIFICATE: spark.createDataFrame([], "user_id long, store string, removed_rows long"),
        },
    )


def _may_go(store: str) -> Column:
    """Rows that an erasure removes; the feed keeps its delete events as proof of the request."""
    return F.lower("op") != "delete" if store == "feed" else F.lit(True)


def erase_users(spark: SparkSession, root: str) -> DataFrame:
    """Remove all rows of users whose winning event in the stored feed is a delete.

    The stores and the certificate of what was removed change in one step, and only then are the old
    versions emptied. A job that stops before that step has removed nothing; one that stops after it
    leaves the emptying to the next run, which finds no more rows to remove. Fails if a store still holds
    a row that should have gone. Returns the certificate: rows removed per user and store.
    """
    stores = read_current(spark, root, [*USER_STORES, CERTIFICATE])
    winners = H.winning_events(stores["feed"].withColumn("op", F.lower("op")))
    erased = materialize(winners.where("_w.op = 'delete'").select("user_id"), "erased-users")

    def doomed(tables: dict[str, DataFrame]) -> DataFrame:
        found = None
        for name in USER_STORES:
            rows = tables[name].where(_may_go(name)).select("user_id").join(erased, "user_id", "left_semi")
            counts = rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("removed_rows"))
            counts = counts.select("user_id", F.lit(name).alias("store"), "removed_rows")
            found = counts if found is None else found.unionByName(counts)
        return found

    removed = materialize(doomed(stores), "removed-rows")
    if not removed.isEmpty():
        kept = {
            name: stores[name].join(erased.withColumn("_erased", F.lit(True)), "user_id", "left")
            .where(F.col("_erased").isNull() | ~_may_go(name)).select(stores[name].columns)
            for name in USER_STORES
        }
        certificate = stores[CERTIFICATE].unionByName(removed).groupBy("user_id", "store").agg(F.sum("removed_rows").alias("removed_rows"))
        replace_tables(spark, root, {**kept, CERTIFICATE: certificate})
    purge_old_versions(spark, root, USER_STORES)

    current = read_current(spark, root, [*USER_STORES, CERTIFICATE])
    if not doomed(current).isEmpty():
        raise RuntimeError("a store still holds rows of erased users")
    return current[CERTIFICATE]


def erase_deleted_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all tables with users' data, erase the users deleted in the change feed from them, and
    return how many rows of each went from each table."""
    root = run_dir(spark, "user-stores")
    store_user_tables(spark, data_dir, root)
    return erase_users(spark, root)


# Reference SQL (DuckDB) for the job above; see starmart.plans.sql_parts.

_HISTORY_ROWS = """
seq AS (
  SELECT user_id, 0 AS src, CAST(NULL AS TIMESTAMP) AS ts, CAST(NULL AS BIGINT) AS uid, 'upsert' AS op,
         (subscription_type, subscription_status, primary_device, country) AS tracked FROM clean
  UNION ALL
  SELECT user_id, 1, changed_at, update_id, op,
         (subscription_type, subscription_status, primary_device, country) FROM events),
versions AS (
  SELECT user_id, op = 'upsert' AND (lag(op) OVER w IS NULL OR lag(op) OVER w = 'delete'
         OR lag(tracked) OVER w IS DISTINCT FROM tracked) AS opens
  FROM seq WINDOW w AS (PARTITION BY user_id ORDER BY src, ts, uid))"""

ERASE_DELETED_USERS_SQL = f"""
WITH {Q.SPLIT_CTES}, {Q.EVENTS_CTES}, {Q.upserted('events')}, {_HISTORY_ROWS},
held AS (
  SELECT user_id, 'export' AS store FROM user_behaviour_raw
  UNION ALL SELECT user_id, 'feed' FROM profile_updates WHERE lower(op) <> 'delete'
  UNION ALL SELECT user_id, split FROM split
  UNION ALL SELECT user_id, 'users' FROM main
  UNION ALL SELECT user_id, 'history' FROM versions WHERE opens)
SELECT user_id, store, count(*) AS removed_rows FROM held
WHERE user_id IN (SELECT user_id FROM winners WHERE op = 'delete') GROUP BY ALL
"""
