"""Star schema jobs: dimensions, fact, warehouse loads, merges and the star reports."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import star as S
from starmart.plans import sql_parts as Q
from starmart.plans.inputs import clean_rows, country_table, split_rows
from starmart.session import materialize, run_dir
from starmart.sources.warehouse import counts_read_back, read_tables, table_path, write_tables

STAR_TABLES = ["dim_country", "dim_date", "dim_subscription", "dim_engagement", "fact_user_activity"]


def build_dim_country(spark: SparkSession, data_dir: str, as_of: datetime.datetime | None = None) -> DataFrame:
    """Versioned country dimension from the operational country table."""
    return S.build_dim_country(country_table(spark, data_dir), as_of or S.run_as_of())


def build_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date dimension of the clean users' signup days."""
    return S.build_dim_date(clean_rows(spark, data_dir, stored=True))


def build_dim_subscription(spark: SparkSession, data_dir: str, as_of: datetime.datetime | None = None) -> DataFrame:
    """Subscription dimension of the clean users' (plan, status) pairs."""
    return S.build_dim_subscription(clean_rows(spark, data_dir, stored=True), as_of or S.run_as_of())


def build_dim_engagement(spark: SparkSession, data_dir: str, as_of: datetime.datetime | None = None) -> DataFrame:
    """Engagement junk dimension of the clean users' (device, ad, feature) triples."""
    return S.build_dim_engagement(clean_rows(spark, data_dir, stored=True), as_of or S.run_as_of())


def star_tables(
    spark: SparkSession, data_dir: str, as_of: datetime.datetime | None = None, users: DataFrame | None = None
) -> dict[str, DataFrame]:
    """All five star tables over all clean rows (lazy apart from key numbering); ``users`` are those
    rows if they are stored already."""
    users = clean_rows(spark, data_dir, stored=True) if users is None else users
    return S.build_star(users, country_table(spark, data_dir), as_of or S.run_as_of())


def build_fact_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The activity fact over all clean users."""
    return star_tables(spark, data_dir)["fact_user_activity"]


def load_star(
    spark: SparkSession, data_dir: str, warehouse: str, as_of: datetime.datetime | None = None
) -> DataFrame:
    """Build the star from all clean rows and write it under ``warehouse``, dimensions first.

    One as-of time for the whole run. Returns (table_name, row_count) read back after writing.
    """
    tables = star_tables(spark, data_dir, as_of or S.run_as_of())
    write_tables(tables, warehouse)
    return counts_read_back(spark, warehouse, STAR_TABLES)


def load_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star into a fresh warehouse folder of this run and report the stored counts."""
    return load_star(spark, data_dir, run_dir(spark, "warehouse"))


def stored_star(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Load the star into a warehouse of this run and return its stored tables."""
    warehouse = run_dir(spark, "report-warehouse")
    write_tables(star_tables(spark, data_dir), warehouse)
    return read_tables(spark, warehouse, STAR_TABLES)


def star_detail(t: dict[str, DataFrame], n: int = 50) -> DataFrame:
    """The first ``n`` rows (by fact_tk) of a stored star whose four keys all resolve, with attributes."""
    f = t["fact_user_activity"]
    joined = (
        f.join(t["dim_country"], "country_tk")
        .join(t["dim_date"], "date_tk")
        .join(t["dim_subscription"], "subscription_tk")
        .join(t["dim_engagement"], "engagement_tk")
    )
    return (
        joined.select(
            "fact_tk",
            F.col("full_date").alias("signup_date"),
            F.col("name").alias("country"),
            "continent",
            F.col("type_name").alias("subscription_type"),
            F.col("status").alias("subscription_status"),
            F.col("device_name").alias("device"),
            "listening_hours",
            "age",
        )
        .orderBy("fact_tk")
        .limit(n)
    )


def report_star_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 50 fact rows with their dimension attributes."""
    return star_detail(stored_star(spark, data_dir))


def report_unmapped_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country members with no known continent (NULL or 'Unknown')."""
    dim = build_dim_country(spark, data_dir)
    return dim.where(F.col("continent").isNull() | (F.col("continent") == "Unknown")).select("name")


def report_dates_per_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date-dimension days (not signups) per year, quarter and month, latest first."""
    dim = build_dim_date(spark, data_dir)
    return (
        dim.groupBy("year", "quarter", "month_name")
        .agg(F.count(F.lit(1)).alias("date_count"))
        .orderBy(F.desc("year"), F.desc("quarter"), "month_name")
    )


def _fact_and(spark: SparkSession, data_dir: str, dims: list[str]) -> dict[str, DataFrame]:
    """Fact rows keyed by the chosen dimensions only, and those dimensions.

    The reports built on this read no fact_tk and only the keys of their own dimensions, so
    neither the numbering nor the other lookups run.
    """
    users = clean_rows(spark, data_dir, stored=True)
    as_of = S.run_as_of()
    built = {
        "dim_country": lambda: S.build_dim_country(country_table(spark, data_dir), as_of),
        "dim_date": lambda: S.build_dim_date(users),
        "dim_subscription": lambda: S.build_dim_subscription(users, as_of),
        "dim_engagement": lambda: S.build_dim_engagement(users, as_of),
    }
    chosen = {k: (materialize(v(), k) if k in dims else None) for k, v in built.items()}
    fact = S.resolve_fact_keys(users, *chosen.values())
    return {"fact": fact, **{d: chosen[d] for d in dims}}


def report_users_per_subscription(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows per subscription type and status, largest first."""
    t = _fact_and(spark, data_dir, ["dim_subscription"])
    return (
        t["fact"].join(t["dim_subscription"], "subscription_tk")
        .groupBy("type_name", "status")
        .agg(F.count(F.lit(1)).alias("user_count"))
        .orderBy(F.desc("user_count"), "type_name", "status")
    )


def rating_by_device(fact: DataFrame, dim_engagement: DataFrame) -> DataFrame:
    """Mean suggestion rating (4 decimals, half up) and row count per device, best first."""
    return (
        fact.join(dim_engagement, "engagement_tk")
        .groupBy("device_name")
        .agg(
            F.round(F.avg("suggestion_rating"), 4).alias("avg_rating"),
            F.count(F.lit(1)).alias("record_count"),
        )
        .orderBy(F.desc("avg_rating"), "device_name")
    )


def report_rating_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean music-suggestion rating and row count per device over the star."""
    t = _fact_and(spark, data_dir, ["dim_engagement"])
    return rating_by_device(t["fact"], t["dim_engagement"])


def report_fact_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` rows of the stored fact with the lowest fact_tk."""
    return stored_star(spark, data_dir)["fact_user_activity"].orderBy("fact_tk").limit(n)


def report_facts_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows per country key, the NULL key as its own group."""
    t = _fact_and(spark, data_dir, ["dim_country"])
    return t["fact"].groupBy("country_tk").agg(F.count(F.lit(1)).alias("fact_count"))


def report_country_by_key(spark: SparkSession, data_dir: str, keys=(1, 4)) -> DataFrame:
    """Country members whose surrogate key is among ``keys``."""
    dim = build_dim_country(spark, data_dir)
    return dim.where(F.col("country_tk").isin(*keys))


def signups_per_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signups (fact rows) per year, quarter and month through the date dimension."""
    t = _fact_and(spark, data_dir, ["dim_date"])
    return (
        t["fact"].join(t["dim_date"], "date_tk")
        .groupBy("year", "quarter", "month", "month_name")
        .agg(F.count(F.lit(1)).alias("signup_count"))
        .select("year", "quarter", "month", "month_name", "signup_count")
    )


def signups_per_country_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signups (fact rows) per country member and calendar month.

    Fact rows join the date dimension for the month and the country dimension for the member's
    name and continent; users whose country has no member form the NULL country group, so the
    counts add up to the fact's row count.
    """
    t = _fact_and(spark, data_dir, ["dim_country", "dim_date"])
    joined = t["fact"].join(t["dim_date"], "date_tk").join(t["dim_country"], "country_tk", "left")
    return joined.groupBy(
        F.col("name").alias("country"), "continent", "year", "month"
    ).agg(F.count(F.lit(1)).alias("signup_count"))


def two_source_star(
    spark: SparkSession,
    countries: DataFrame,
    holdout_csv: str,
    warehouse: str,
    as_of: datetime.datetime | None = None,
) -> DataFrame:
    """Build the star from a country table and a holdout user file and replace the warehouse.

    ``countries`` is typically read from the operational database; the holdout file is read
    with the declared clean schema (no inference). Countries missing from the table give NULL
    country keys and the fact keeps those rows. Returns the stored counts.
    """
    from starmart.schema import CLEAN_SCHEMA
    from starmart.sources.files import read_csv

    users = materialize(read_csv(spark, holdout_csv, CLEAN_SCHEMA), "holdout-users")
    tables = S.build_star(users, countries, as_of or S.run_as_of())
    write_tables(tables, warehouse)
    return counts_read_back(spark, warehouse, STAR_TABLES)


def missing_members(
    dims: dict[str, DataFrame], incoming: DataFrame, as_of: datetime.datetime
) -> dict[str, DataFrame]:
    """Per dimension built from users the members that ``incoming`` users need and it lacks, with keys
    after its last one in their natural order."""
    return {
        "dim_date": S.new_members(
            dims["dim_date"],
            incoming.select(F.col("signup_date").alias("full_date")).where("full_date IS NOT NULL"),
            "date_tk",
            ["full_date"],
            lambda k: k.select(
                F.col("date_tk").cast("int"),
                "full_date",
                *[v.alias(n) for n, v in S.date_parts("full_date").items()],
                *[v.alias(n) for n, v in S.date_names("full_date").items()],
            ),
        ),
        "dim_subscription": S.new_members(
            dims["dim_subscription"],
            incoming.select(*[F.col(s).alias(d) for d, s in S.SUBSCRIPTION_MEMBER.items()]),
            "subscription_tk",
            list(S.SUBSCRIPTION_MEMBER),
            lambda k: k.withColumns(
                {"subscription_id": F.col("subscription_tk").cast("int"), **S.version_columns(as_of)}
            ).select(*S.DIM_SUBSCRIPTION_COLUMNS),
        ),
        "dim_engagement": S.new_members(
            dims["dim_engagement"],
            incoming.select(*[F.col(s).alias(d) for d, s in S.ENGAGEMENT_MEMBER.items()]),
            "engagement_tk",
            list(S.ENGAGEMENT_MEMBER),
            lambda k: k.withColumns(S.version_columns(as_of)).select(*S.DIM_ENGAGEMENT_COLUMNS),
        ),
    }


def merge_into_star(
    spark: SparkSession, warehouse: str, users: DataFrame, as_of: datetime.datetime | None = None
) -> int:
    """Merge new users into a stored star, keeping existing keys.

    The stored fact also holds each row's user_id; users already there are skipped. dim_country is
    unchanged. New date, subscription and engagement members get keys after the current maximum in
    their natural order and are appended, then the new fact rows are, numbered after the current
    maximum in fact order. Stored rows are never rewritten, so a merge may stop at any point: a
    rerun finds what is there and adds only the rest. Returns the number of fact rows added.
    """
    as_of = as_of or S.run_as_of()
    t = read_tables(spark, warehouse, STAR_TABLES)
    known = t["fact_user_activity"].select("user_id")
    incoming = materialize(users.join(known, "user_id", "left_anti"), "merge-incoming")
    members = missing_members(t, incoming, as_of)
    write_tables(members, warehouse, mode="append")

    dims = read_tables(spark, warehouse, STAR_TABLES[:-1])
    start = int(t["fact_user_activity"].agg(F.max("fact_tk")).first()[0] or 0) + 1
    new_fact = S.number_fact(S.resolve_fact_keys(incoming, *dims.values()), start=start, keep_user=True)
    write_tables({"fact_user_activity": new_fact}, warehouse, mode="append")
    return incoming.count()


def merge_holdout_into_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star from the main set, merge the holdout users into it (twice: the second
    merge must add nothing) and return the merged fact."""
    as_of = S.run_as_of()
    labelled = split_rows(spark, data_dir)
    main = labelled.where("split = 'main'").drop("split")
    holdout = labelled.where("split = 'holdout'").drop("split")
    warehouse = run_dir(spark, "merge-warehouse")
    write_tables(S.build_star(main, country_table(spark, data_dir), as_of, keep_user=True), warehouse)
    merge_into_star(spark, warehouse, holdout, as_of)
    again = merge_into_star(spark, warehouse, holdout, as_of)
    if again:
        raise RuntimeError(f"a repeated merge added {again} fact rows")
    return spark.read.parquet(table_path(warehouse, "fact_user_activity")).select(*S.FACT_COLUMNS)


# Reference SQL (DuckDB) for the jobs above; see starmart.plans.sql_parts.

BUILD_DIM_DATE_SQL = f"WITH {Q.STAR_CTES} SELECT * FROM dim_date"

BUILD_FACT_USER_ACTIVITY_SQL = f"WITH {Q.STAR_CTES} SELECT * FROM fact"

REPORT_FACT_PREVIEW_SQL = f"WITH {Q.STAR_CTES} SELECT * FROM fact ORDER BY fact_tk LIMIT 10"

REPORT_FACTS_PER_COUNTRY_SQL = (
    f"WITH {Q.STAR_CTES} SELECT country_tk, count(*) AS fact_count FROM fact GROUP BY country_tk"
)

REPORT_STAR_DETAIL_SQL = f"""
WITH {Q.STAR_CTES}
SELECT f.fact_tk, d.full_date AS signup_date, c.name AS country, c.continent,
       s.type_name AS subscription_type, s.status AS subscription_status, e.device_name AS device,
       f.listening_hours, f.age
FROM fact f
JOIN dim_country c ON c.country_tk = f.country_tk
JOIN dim_date d ON d.date_tk = f.date_tk
JOIN dim_subscription s ON s.subscription_tk = f.subscription_tk
JOIN dim_engagement e ON e.engagement_tk = f.engagement_tk
ORDER BY f.fact_tk LIMIT 50
"""

REPORT_UNMAPPED_COUNTRIES_SQL = (
    f"WITH {Q.STAR_CTES} SELECT name FROM dim_country "
    "WHERE continent IS NULL OR continent = 'Unknown'"
)

REPORT_DATES_PER_PERIOD_SQL = (
    f"WITH {Q.STAR_CTES} SELECT year, quarter, month_name, count(*) AS date_count "
    "FROM dim_date GROUP BY ALL"
)

REPORT_USERS_PER_SUBSCRIPTION_SQL = f"""
WITH {Q.STAR_CTES}
SELECT s.type_name, s.status, count(*) AS user_count
FROM fact f JOIN dim_subscription s ON s.subscription_tk = f.subscription_tk GROUP BY ALL
"""

REPORT_RATING_BY_DEVICE_SQL = f"""
WITH {Q.STAR_CTES}
SELECT e.device_name, round(avg(f.suggestion_rating), 4) AS avg_rating, count(*) AS record_count
FROM fact f JOIN dim_engagement e ON e.engagement_tk = f.engagement_tk GROUP BY ALL
"""

SIGNUPS_PER_PERIOD_SQL = f"""
WITH {Q.STAR_CTES}
SELECT d.year, d.quarter, d.month, d.month_name, count(*) AS signup_count
FROM fact f JOIN dim_date d ON d.date_tk = f.date_tk GROUP BY ALL
"""

LOAD_STAR_SCHEMA_SQL = f"""
WITH {Q.STAR_CTES}
SELECT 'dim_country' AS table_name, count(*) AS row_count FROM dim_country
UNION ALL SELECT 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'dim_subscription', count(*) FROM dim_subscription
UNION ALL SELECT 'dim_engagement', count(*) FROM dim_engagement
UNION ALL SELECT 'fact_user_activity', count(*) FROM fact
"""

_MAIN_STAR = Q.SPLIT_CTES + "," + Q.STAR_TAIL_CTES.replace("FROM clean", "FROM main")

MERGE_HOLDOUT_INTO_STAR_SQL = f"""
WITH {_MAIN_STAR},
hold AS (SELECT * EXCLUDE (split) FROM split WHERE split = 'holdout'),
new_dates AS (
  SELECT DISTINCT signup_date AS full_date FROM hold
  WHERE signup_date NOT IN (SELECT full_date FROM dim_date)),
merged_date AS (
  SELECT date_tk, full_date FROM dim_date
  UNION ALL
  SELECT CAST((SELECT max(date_tk) FROM dim_date) + row_number() OVER (ORDER BY full_date) AS INT),
         full_date FROM new_dates),
new_subs AS (
  SELECT DISTINCT subscription_type AS type_name, subscription_status AS status FROM hold
  EXCEPT SELECT type_name, status FROM dim_subscription),
merged_sub AS (
  SELECT subscription_tk, type_name, status FROM dim_subscription
  UNION ALL
  SELECT (SELECT max(subscription_tk) FROM dim_subscription)
           + row_number() OVER (ORDER BY type_name, status), type_name, status FROM new_subs),
new_eng AS (
  SELECT DISTINCT primary_device AS device_name, ad_interaction, most_liked_feature FROM hold
  EXCEPT SELECT device_name, ad_interaction, most_liked_feature FROM dim_engagement),
merged_eng AS (
  SELECT engagement_tk, device_name, ad_interaction, most_liked_feature FROM dim_engagement
  UNION ALL
  SELECT (SELECT max(engagement_tk) FROM dim_engagement)
           + row_number() OVER (ORDER BY device_name, ad_interaction, most_liked_feature),
         device_name, ad_interaction, most_liked_feature FROM new_eng),
hold_fact AS (
  SELECT CAST((SELECT max(fact_tk) FROM fact) + row_number() OVER (
           ORDER BY c.country_tk NULLS FIRST, d.date_tk, s.subscription_tk, e.engagement_tk, u.user_id)
         AS BIGINT) AS fact_tk,
         c.country_tk, d.date_tk, s.subscription_tk, e.engagement_tk, u.age,
         u.avg_listening_hours_per_week AS listening_hours, u.playlists_created,
         u.avg_skips_per_day AS skips_per_day, u.music_suggestion_rating_1_to_5 AS suggestion_rating,
         u.months_inactive,
         CASE WHEN u.ad_conversion_to_subscription = 'Yes' THEN 1 ELSE 0 END AS ad_conversion
  FROM hold u
  LEFT JOIN dim_country c ON {Q.fold('c.name')} = {Q.fold('u.country')}
  LEFT JOIN merged_date d ON d.full_date = u.signup_date
  LEFT JOIN merged_sub s ON s.type_name = u.subscription_type AND s.status = u.subscription_status
  LEFT JOIN merged_eng e ON e.device_name = u.primary_device AND e.ad_interaction = u.ad_interaction
       AND e.most_liked_feature = u.most_liked_feature)
SELECT * FROM fact UNION ALL SELECT * FROM hold_fact
"""

SIGNUPS_PER_COUNTRY_MONTH_SQL = f"""
WITH {Q.STAR_CTES}
SELECT c.name AS country, c.continent, d.year, d.month, count(*) AS signup_count
FROM fact f JOIN dim_date d ON d.date_tk = f.date_tk
LEFT JOIN dim_country c ON c.country_tk = f.country_tk
GROUP BY ALL
"""
