"""Jobs over a star that is already stored: keeping it up to date and summarising it.

The warehouse is a folder whose tables are replaced in one step (see ``starmart.sources.versions``).
Its fact also holds each row's user_id, by which later changes find it.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import history as H
from starmart.operators import star as S
from starmart.plans import sql_parts as Q
from starmart.plans.inputs import clean_rows, country_table, events
from starmart.plans.star import STAR_TABLES, missing_members
from starmart.schema import CLEAN_SCHEMA
from starmart.session import materialize, run_dir
from starmart.sources.versions import read_current, replace_tables


def store_star(spark: SparkSession, data_dir: str, warehouse: str) -> None:
    """Build the star from all clean users and the country table, and store it."""
    users = clean_rows(spark, data_dir, stored=True)
    star = S.build_star(users, country_table(spark, data_dir), S.run_as_of(), keep_user=True)
    replace_tables(spark, warehouse, star)


def apply_changes(
    spark: SparkSession, warehouse: str, feed_events: DataFrame, as_of: datetime.datetime | None = None
) -> None:
    """Bring the stored star up to date with distinct change events (``op`` in lower case).

    Each user's winning event decides: a delete removes the user's fact row, an upsert replaces its
    keys and measures or adds a row. Users without events keep theirs. Dimension members and fact rows
    keep their keys; new ones are numbered after the last. Countries come from the country table
    alone, so dim_country doesn't change. All tables change in one step, so a job that was stopped has
    changed nothing, and applying the same events again gives the same star.
    """
    stored = read_current(spark, warehouse, STAR_TABLES)
    fact = stored["fact_user_activity"]
    winners = materialize(H.winning_events(feed_events), "winning-events")
    nobody = spark.createDataFrame([], CLEAN_SCHEMA)
    changed = materialize(H.apply_winners(nobody, winners).drop("updated_at"), "changed-users")

    added = missing_members(stored, changed, as_of or S.run_as_of())
    dims = {name: materialize(stored[name].unionByName(rows), name) for name, rows in added.items()}

    rows = S.resolve_fact_keys(changed, stored["dim_country"], *dims.values()).join(
        fact.select("user_id", "fact_tk"), "user_id", "left"
    )
    rows = materialize(rows, "changed-facts")
    last = fact.agg(F.max("fact_tk")).first()[0] or 0
    columns = [*S.FACT_COLUMNS, "user_id"]
    new = S.number_fact(rows.where("fact_tk IS NULL").drop("fact_tk"), start=last + 1, keep_user=True)
    untouched = fact.join(winners.select("user_id"), "user_id", "left_anti").select(columns)
    current = untouched.unionByName(rows.where("fact_tk IS NOT NULL").select(columns)).unionByName(new)
    replace_tables(spark, warehouse, {**dims, "fact_user_activity": current})


def apply_changes_to_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the star of the export, apply the change feed to it and return the stored fact."""
    warehouse = run_dir(spark, "changing-star")
    store_star(spark, data_dir, warehouse)
    apply_changes(spark, warehouse, events(spark, data_dir))
    return read_current(spark, warehouse, ["fact_user_activity"])["fact_user_activity"].select("user_id", *S.FACT_COLUMNS)


def refresh_countries(spark: SparkSession, warehouse: str, country_source: DataFrame, at: datetime.datetime) -> None:
    """Bring the stored country dimension up to date with a snapshot of the country table taken ``at``.
    A warehouse without the dimension starts with an empty one."""
    try:
        dim = read_current(spark, warehouse, ["dim_country"])["dim_country"]
    except KeyError:
        dim = S.build_dim_country(country_source.limit(0), at)
    replace_tables(spark, warehouse, {"dim_country": S.refresh_country_versions(dim, country_source, at)})


# The hierarchies of the activity summary: level names from coarse to fine and the column each adds.
HIERARCHIES = {
    "time_level": {"all": None, "year": "year", "quarter": "quarter", "month": "month"},
    "place_level": {"all": None, "continent": "continent", "country": "country"},
    "plan_level": {"all": None, "type": "type_name"},
}
SUMMED = {"user_count": "bigint", "total_hours": "double", "total_rating": "bigint", "conversion_count": "bigint"}


def activity_summary(star: dict[str, DataFrame]) -> DataFrame:
    """Counts and sums of the stored fact at every combination of levels of its hierarchies.

    The fact is read once and first summed per combination of its keys; names are looked up for those
    sums only, and the coarser levels are grouping sets over the finest. Facts whose key is NULL form a
    member of their own, with NULL in its columns.
    """
    keys = ["date_tk", "country_tk", "subscription_tk"]
    per_key = star["fact_user_activity"].groupBy(*keys).agg(
        F.count(F.lit(1)).alias("user_count"),
        F.sum("listening_hours").alias("total_hours"),
        F.sum("suggestion_rating").alias("total_rating"),
        F.sum("ad_conversion").alias("conversion_count"),
    )
    named = (
        per_key.join(star["dim_date"].select("date_tk", "year", "quarter", "month"), "date_tk", "left")
        .join(star["dim_country"].select("country_tk", "continent", F.col("name").alias("country")), "country_tk", "left")
        .join(star["dim_subscription"].select("subscription_tk", "type_name"), "subscription_tk", "left")
    )
    columns = [c for levels in HIERARCHIES.values() for c in levels.values() if c]
    finest = named.groupBy(*columns).agg(*[F.sum(c).alias(c) for c in SUMMED])

    sets: list[list[str]] = [[]]
    for levels in HIERARCHIES.values():
        steps = [c for c in levels.values() if c]
        sets = [own + steps[:n] for own in sets for n in range(len(steps) + 1)]
    level_names = []
    for name, levels in HIERARCHIES.items():
        level = F.lit("all")
        for label, column in levels.items():
            if column:
                level = F.when(F.grouping(column) == 0, F.lit(label)).otherwise(level)
        level_names.append(level.alias(name))
    totals = finest.groupingSets([[F.col(c) for c in own] for own in sets], *[F.col(c) for c in columns]).agg(
        *level_names, *[F.sum(c).cast(kind).alias(c) for c, kind in SUMMED.items()]
    )
    return totals.where("user_count > 0").select(*HIERARCHIES, *columns, *SUMMED)


def summarise_activity(spark: SparkSession, warehouse: str) -> DataFrame:
    """Store the summary of the warehouse's star beside it, and return it as stored."""
    star = read_current(spark, warehouse, STAR_TABLES)
    replace_tables(spark, warehouse, {"activity_cube": activity_summary(star)})
    return read_current(spark, warehouse, ["activity_cube"])["activity_cube"]


def activity_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the star of the export and summarise it."""
    warehouse = run_dir(spark, "summarised-star")
    store_star(spark, data_dir, warehouse)
    return summarise_activity(spark, warehouse)


# Reference SQL (DuckDB) for the jobs above; see starmart.plans.sql_parts.

_STAR_WITH_USERS = Q.STAR_CTES.replace("END AS ad_conversion\n", "END AS ad_conversion, u.user_id\n")


def _extended(dim: str, key: str, member: dict[str, str], source: str = "upserts") -> str:
    """CTE of a dimension with the members that only upserted users have."""
    new, old = ", ".join(f"{src} AS {dst}" for dst, src in member.items()), ", ".join(member)
    order = ", ".join(f"{c} NULLS FIRST" for c in member)
    return f"""
new_{dim} AS (SELECT DISTINCT {new} FROM {source} EXCEPT SELECT {old} FROM {dim}),
all_{dim} AS (
  SELECT {key}, {old} FROM {dim} UNION ALL
  SELECT (SELECT coalesce(max({key}), 0) FROM {dim}) + row_number() OVER (ORDER BY {order}), {old}
  FROM new_{dim})"""


def _matches(alias: str, member: dict[str, str]) -> str:
    return " AND ".join(f"{alias}.{dst} IS NOT DISTINCT FROM u.{src}" for dst, src in member.items())


_DATE = {"full_date": "signup_date"}

APPLY_CHANGES_TO_STAR_SQL = f"""
WITH {_STAR_WITH_USERS}, {Q.EVENTS_CTES}, {Q.upserted('events')},
upserts AS (SELECT * FROM current_rows WHERE updated_at IS NOT NULL),
{_extended('dim_date', 'date_tk', _DATE, '(FROM upserts WHERE signup_date IS NOT NULL)')},
{_extended('dim_subscription', 'subscription_tk', S.SUBSCRIPTION_MEMBER)},
{_extended('dim_engagement', 'engagement_tk', S.ENGAGEMENT_MEMBER)},
changed AS (
  SELECT u.user_id, c.country_tk, d.date_tk, s.subscription_tk, e.engagement_tk, u.age,
         u.avg_listening_hours_per_week AS listening_hours, u.playlists_created,
         u.avg_skips_per_day AS skips_per_day, u.music_suggestion_rating_1_to_5 AS suggestion_rating,
         u.months_inactive,
         CASE WHEN u.ad_conversion_to_subscription = 'Yes' THEN 1 ELSE 0 END AS ad_conversion, f.fact_tk
  FROM upserts u
  LEFT JOIN dim_country c ON {Q.fold('c.name')} = {Q.fold('u.country')}
  LEFT JOIN all_dim_date d ON {_matches('d', _DATE)}
  LEFT JOIN all_dim_subscription s ON {_matches('s', S.SUBSCRIPTION_MEMBER)}
  LEFT JOIN all_dim_engagement e ON {_matches('e', S.ENGAGEMENT_MEMBER)}
  LEFT JOIN fact f ON f.user_id = u.user_id),
numbered AS (
  SELECT * REPLACE ((SELECT coalesce(max(fact_tk), 0) FROM fact) + row_number() OVER (ORDER BY
    country_tk NULLS FIRST, date_tk NULLS FIRST, subscription_tk, engagement_tk, user_id) AS fact_tk)
  FROM changed WHERE fact_tk IS NULL),
every AS (
  SELECT * FROM fact WHERE user_id NOT IN (SELECT user_id FROM winners)
  UNION ALL BY NAME SELECT * FROM changed WHERE fact_tk IS NOT NULL
  UNION ALL BY NAME SELECT * FROM numbered)
SELECT user_id, {", ".join(S.FACT_COLUMNS)} FROM every
"""

ACTIVITY_CUBE_SQL = f"""
WITH {Q.STAR_CTES}
SELECT CASE WHEN grouping(month) = 0 THEN 'month' WHEN grouping(quarter) = 0 THEN 'quarter'
            WHEN grouping(year) = 0 THEN 'year' ELSE 'all' END AS time_level,
       CASE WHEN grouping(c.name) = 0 THEN 'country' WHEN grouping(continent) = 0 THEN 'continent'
            ELSE 'all' END AS place_level,
       CASE WHEN grouping(type_name) = 0 THEN 'type' ELSE 'all' END AS plan_level,
       year, quarter, month, continent, c.name AS country, type_name, count(*) AS user_count,
       sum(listening_hours) AS total_hours, sum(suggestion_rating) AS total_rating,
       sum(ad_conversion) AS conversion_count
FROM fact LEFT JOIN dim_date USING (date_tk) LEFT JOIN dim_country c USING (country_tk)
LEFT JOIN dim_subscription USING (subscription_tk)
GROUP BY GROUPING SETS ((), (year), (year, quarter), (year, quarter, month)),
         GROUPING SETS ((), (continent), (continent, c.name)), GROUPING SETS ((), (type_name))
HAVING count(*) > 0
"""
