"""Analytical reports over the clean users, approximate statistics and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions import canonical_country, continent_of, month_start
from starmart.plans import sql_parts as Q
from starmart.plans.inputs import clean_rows, raw_export
from starmart.schema import HOURS


def with_country(users: DataFrame) -> DataFrame:
    """Users with ``canonical_name`` and ``continent`` of their country value."""
    return users.withColumns(
        {
            "canonical_name": F.when(F.col("country").isNotNull(), canonical_country("country")),
            "continent": F.when(F.col("country").isNotNull(), continent_of("country")),
        }
    )


def listening_by_continent_subscription(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users and mean weekly listening hours per continent and subscription type."""
    users = with_country(clean_rows(spark, data_dir))
    return users.groupBy("continent", "subscription_type").agg(
        F.count(F.lit(1)).alias("user_count"), F.avg(HOURS).alias("avg_hours")
    )


def inactive_share_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of users with status exactly 'Inactive' per canonical country."""
    users = with_country(clean_rows(spark, data_dir))
    agg = users.groupBy("canonical_name").agg(
        F.count(F.lit(1)).alias("user_count"),
        F.count_if(F.col("subscription_status") == "Inactive").alias("inactive_count"),
    )
    return agg.select(
        "canonical_name",
        "user_count",
        F.col("inactive_count").cast("long"),
        (F.col("inactive_count") / F.col("user_count")).alias("inactive_share"),
    )


def ad_conversion_by_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion rate (exactly 'Yes') per primary device and ad interaction."""
    users = clean_rows(spark, data_dir)
    agg = users.groupBy("primary_device", "ad_interaction").agg(
        F.count(F.lit(1)).alias("user_count"),
        F.count_if(F.col("ad_conversion_to_subscription") == "Yes").alias("converted_count"),
    )
    return agg.select(
        "primary_device",
        "ad_interaction",
        "user_count",
        F.col("converted_count").cast("long"),
        (F.col("converted_count") / F.col("user_count")).alias("conversion_rate"),
    )


def genre_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Favourite-genre mix per ten-year age band (floor(age / 10) * 10)."""
    users = clean_rows(spark, data_dir)
    band = (F.floor(F.col("age") / 10) * 10).cast("int").alias("age_band")
    counts = users.groupBy(band, "favorite_genre").agg(F.count(F.lit(1)).alias("user_count"))
    in_band = Window.partitionBy("age_band")
    return counts.withColumn(
        "share_in_band", F.col("user_count") / F.sum("user_count").over(in_band)
    )


def country_counts(users: DataFrame) -> DataFrame:
    return with_country(users).groupBy("canonical_name").agg(F.count(F.lit(1)).alias("user_count"))


def top_countries_by_users(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` canonical countries with most users, ties by name (code point)."""
    counts = country_counts(clean_rows(spark, data_dir))
    top = counts.orderBy(F.desc("user_count"), F.asc_nulls_first("canonical_name")).limit(n)
    rank = F.row_number().over(
        Window.orderBy(F.desc("user_count"), F.asc_nulls_first("canonical_name"))
    )
    return top.select(rank.cast("int").alias("country_rank"), "canonical_name", "user_count")


def users_rollup_continent_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """User counts per (continent, country), per continent and in total (one rollup)."""
    users = with_country(clean_rows(spark, data_dir))
    rolled = users.rollup("continent", "canonical_name").agg(
        F.count(F.lit(1)).alias("user_count"),
        F.grouping_id().alias("_g"),
    )
    level = (
        F.when(F.col("_g") == 0, "country").when(F.col("_g") == 1, "continent").otherwise("total")
    )
    return rolled.select(level.alias("level"), "continent", "canonical_name", "user_count")


def device_rank_within_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices ranked by users within each canonical country (ties share a rank)."""
    users = with_country(clean_rows(spark, data_dir))
    counts = users.groupBy("canonical_name", "primary_device").agg(
        F.count(F.lit(1)).alias("user_count")
    )
    w = Window.partitionBy("canonical_name").orderBy(F.desc("user_count"))
    return counts.withColumn("device_rank", F.rank().over(w).cast("int"))


def signup_cohort_inactivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of users flagged inactive for three months per signup-month cohort."""
    users = clean_rows(spark, data_dir)
    agg = users.groupBy(month_start("signup_date").alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("user_count"),
        F.count_if(F.col("inactive_3_months_flag") == 1).alias("inactive_count"),
    )
    return agg.select(
        "cohort_month",
        "user_count",
        F.col("inactive_count").cast("long"),
        (F.col("inactive_count") / F.col("user_count")).alias("inactive_share"),
    )


def feature_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support and confidence of (liked feature -> desired feature) pairs.

    Pair counts come from one aggregation; the per-liked-feature totals and the user count are
    windows over that small result, not further scans of the users.
    """
    users = clean_rows(spark, data_dir)
    pairs = users.groupBy("most_liked_feature", "desired_future_feature").agg(
        F.count(F.lit(1)).alias("pair_count")
    )
    total = F.sum("pair_count").over(Window.partitionBy(F.lit(0)))
    per_liked = F.sum("pair_count").over(Window.partitionBy("most_liked_feature"))
    return pairs.select(
        "most_liked_feature",
        "desired_future_feature",
        "pair_count",
        (F.col("pair_count") / total).alias("support"),
        (F.col("pair_count") / per_liked).alias("confidence"),
    )


def approx_distinct_users_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per canonical country over the whole raw export.

    HyperLogLog++ sketches per group (``approx_count_distinct``, 2% relative standard
    deviation): fixed memory per group, merged map-side, and repeats cannot inflate them.
    """
    raw = with_country(raw_export(spark, data_dir).select("user_id", "country"))
    return raw.groupBy("canonical_name").agg(
        F.approx_count_distinct("user_id", rsd=0.02).cast("double").alias("approx_users")
    )


def approx_listening_hours_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile listening hours per device.

    ``percentile_approx`` keeps a Greenwald-Khanna summary per group; accuracy 10000 bounds the
    rank error by n / 10000 and every answer is a value of the group.
    """
    users = clean_rows(spark, data_dir)
    q = F.percentile_approx(HOURS, [0.5, 0.9, 0.99], 10000)
    return users.groupBy("primary_device").agg(q.alias("_q")).select(
        "primary_device",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


# Reference SQL (DuckDB) for the jobs above; see starmart.plans.sql_parts.

_CANON_CLEAN = Q.CLEAN_CTES + "," + Q.canon_ctes("clean")

LISTENING_BY_CONTINENT_SUBSCRIPTION_SQL = f"""
WITH {_CANON_CLEAN}
SELECT continent, subscription_type, count(*) AS user_count,
       avg(avg_listening_hours_per_week) AS avg_hours
FROM canon GROUP BY ALL
"""

INACTIVE_SHARE_BY_COUNTRY_SQL = f"""
WITH {_CANON_CLEAN}
SELECT canonical_name, count(*) AS user_count,
       count(*) FILTER (WHERE subscription_status = 'Inactive') AS inactive_count,
       count(*) FILTER (WHERE subscription_status = 'Inactive') / count(*) AS inactive_share
FROM canon GROUP BY ALL
"""

AD_CONVERSION_BY_ENGAGEMENT_SQL = f"""
WITH {Q.CLEAN_CTES}
SELECT primary_device, ad_interaction, count(*) AS user_count,
       count(*) FILTER (WHERE ad_conversion_to_subscription = 'Yes') AS converted_count,
       count(*) FILTER (WHERE ad_conversion_to_subscription = 'Yes') / count(*) AS conversion_rate
FROM clean GROUP BY ALL
"""

GENRE_BY_AGE_BAND_SQL = f"""
WITH {Q.CLEAN_CTES}
SELECT age_band, favorite_genre, user_count,
       user_count / sum(user_count) OVER (PARTITION BY age_band) AS share_in_band
FROM (SELECT CAST(floor(age / 10) * 10 AS INT) AS age_band, favorite_genre, count(*) AS user_count
      FROM clean GROUP BY ALL)
"""

TOP_COUNTRIES_BY_USERS_SQL = f"""
WITH {_CANON_CLEAN}
SELECT CAST(row_number() OVER (ORDER BY user_count DESC, canonical_name NULLS FIRST) AS INT) AS country_rank,
       canonical_name, user_count
FROM (SELECT canonical_name, count(*) AS user_count FROM canon GROUP BY 1)
QUALIFY country_rank <= 10
"""

USERS_ROLLUP_CONTINENT_COUNTRY_SQL = f"""
WITH {_CANON_CLEAN}
SELECT 'country' AS level, continent, canonical_name, count(*) AS user_count FROM canon GROUP BY ALL
UNION ALL SELECT 'continent', continent, NULL, count(*) FROM canon GROUP BY continent
UNION ALL SELECT 'total', NULL, NULL, count(*) FROM canon
"""

DEVICE_RANK_WITHIN_COUNTRY_SQL = f"""
WITH {_CANON_CLEAN}
SELECT canonical_name, primary_device, user_count,
       CAST(rank() OVER (PARTITION BY canonical_name ORDER BY user_count DESC) AS INT) AS device_rank
FROM (SELECT canonical_name, primary_device, count(*) AS user_count FROM canon GROUP BY ALL)
"""

SIGNUP_COHORT_INACTIVITY_SQL = f"""
WITH {Q.CLEAN_CTES}
SELECT CAST(date_trunc('month', signup_date) AS DATE) AS cohort_month, count(*) AS user_count,
       count(*) FILTER (WHERE inactive_3_months_flag = 1) AS inactive_count,
       count(*) FILTER (WHERE inactive_3_months_flag = 1) / count(*) AS inactive_share
FROM clean GROUP BY 1
"""

FEATURE_PAIR_AFFINITY_SQL = f"""
WITH {Q.CLEAN_CTES}
SELECT most_liked_feature, desired_future_feature, pair_count,
       pair_count / (SELECT count(*) FROM clean) AS support,
       pair_count / sum(pair_count) OVER (PARTITION BY most_liked_feature) AS confidence
FROM (SELECT most_liked_feature, desired_future_feature, count(*) AS pair_count FROM clean GROUP BY ALL)
"""
