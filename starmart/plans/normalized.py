"""The normalized (relational) model of the main set: lookups, users, round trip and checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import normalize as N
from starmart.operators import validate as V
from starmart.plans import sql_parts as Q
from starmart.plans.cleaning import clean_and_split
from starmart.plans.inputs import HOLDOUT_FRACTION, split_rows, stored_export
from starmart.schema import CLEAN_SCHEMA, SOURCE_COLUMNS
from starmart.session import materialize, run_dir
from starmart.sources.files import read_csv
from starmart.sources.warehouse import read_tables, write_tables

# Lookup tables of the relational model and the main-set column each one is built from.
LOOKUPS = {
    "countries": "country",
    "subscription_types": "subscription_type",
    "genres": "favorite_genre",
    "devices": "primary_device",
}
FEATURE_COLUMNS = ["most_liked_feature", "desired_future_feature"]

# users table: main-set column -> users column (kept or renamed).
USER_COLUMNS = {
    "user_id": "user_id",
    "age": "age",
    "signup_date": "signup_date",
    "subscription_status": "subscription_status",
    "months_inactive": "months_inactive",
    "inactive_3_months_flag": "inactive_3_months_flag",
    "ad_interaction": "ad_interaction",
    "ad_conversion_to_subscription": "ad_conversion",
    "music_suggestion_rating_1_to_5": "suggestion_rating",
    "avg_listening_hours_per_week": "listening_hours",
    "playlists_created": "playlists_created",
    "avg_skips_per_day": "skips_per_day",
}
# Foreign keys: main-set column -> (users column, lookup table).
USER_KEYS = {
    "country": ("country_id", "countries"),
    "subscription_type": ("sub_type_id", "subscription_types"),
    "favorite_genre": ("genre_id", "genres"),
    "primary_device": ("device_id", "devices"),
    "most_liked_feature": ("liked_feature_id", "features"),
    "desired_future_feature": ("desired_feature_id", "features"),
}
RELATIONAL_TABLES = ["countries", "subscription_types", "genres", "devices", "features", "users"]

# Declared constraints: (table, column, rule, limit).
CONSTRAINTS = (
    [(t, "id", r, None) for t in RELATIONAL_TABLES[:5] for r in ("not_null", "unique")]
    + [
        (t, "name", r, None)
        for t in RELATIONAL_TABLES[:5]
        for r in ("not_null", "unique")
    ]
    + [
        (t, "name", "max_length", 100 if t in ("countries", "features") else 50)
        for t in RELATIONAL_TABLES[:5]
    ]
    + [
        ("users", "user_id", "not_null", None),
        ("users", "user_id", "unique", None),
        ("users", "subscription_status", "max_length", 20),
        ("users", "ad_interaction", "max_length", 10),
        ("users", "ad_conversion", "max_length", 10),
    ]
    + [
        (t, k, r, None)
        for t, k in [
            ("dim_country", "country_tk"),
            ("dim_date", "date_tk"),
            ("dim_subscription", "subscription_tk"),
            ("dim_engagement", "engagement_tk"),
            ("fact_user_activity", "fact_tk"),
        ]
        for r in ("not_null", "unique")
    ]
)

# Foreign keys checked after a load: (child table, column, parent table, parent key).
REFERENCES = [
    ("users", "country_id", "countries", "id"),
    ("users", "sub_type_id", "subscription_types", "id"),
    ("users", "genre_id", "genres", "id"),
    ("users", "device_id", "devices", "id"),
    ("users", "liked_feature_id", "features", "id"),
    ("users", "desired_feature_id", "features", "id"),
    ("fact_user_activity", "country_tk", "dim_country", "country_tk"),
    ("fact_user_activity", "date_tk", "dim_date", "date_tk"),
    ("fact_user_activity", "subscription_tk", "dim_subscription", "subscription_tk"),
    ("fact_user_activity", "engagement_tk", "dim_engagement", "engagement_tk"),
]


def labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows with their split label, computed once and stored for the jobs that read the
    main set several times (lookups, users, round trip)."""
    return materialize(split_rows(spark, data_dir), "split-users")


def main_set(labelled: DataFrame) -> DataFrame:
    return labelled.where(F.col("split") == "main").drop("split")


def relational_model(main: DataFrame) -> dict[str, DataFrame]:
    """Five lookups and the users table of the main set (lookups materialized by numbering)."""
    lookups = materialize(N.build_lookups(main, LOOKUPS), "lookups")
    tables = {name: N.lookup_of(lookups, name) for name in LOOKUPS}
    tables["features"] = materialize(
        N.build_shared_lookup(main, FEATURE_COLUMNS, "user_id"), "features"
    )
    tables["users"] = encode_users(main, tables)
    return tables


def encode_users(rows: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """Rows of the users table: names replaced by the ids of ``lookups``."""
    encode = {src: (key, lookups[lk]) for src, (key, lk) in USER_KEYS.items()}
    return N.normalize_entity(rows, USER_COLUMNS, encode)


def wide_users(tables: dict[str, DataFrame]) -> DataFrame:
    """The wide table rebuilt from users and lookups, source column names and order."""
    by_source = {src: dst for src, dst in USER_COLUMNS.items()}
    keys = {src: (key, tables[lk]) for src, (key, lk) in USER_KEYS.items()}
    columns = [(c, keys[c] if c in keys else by_source[c]) for c in SOURCE_COLUMNS]
    return N.denormalize(tables["users"], columns)


def denormalized_users(tables: dict[str, DataFrame]) -> DataFrame:
    """The rebuilt wide table in user order."""
    return wide_users(tables).orderBy("user_id")


def build_lookup_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country, subscription type, genre and device lookups of the main set (lookup, id, name)."""
    return N.build_lookups(main_set(labelled_rows(spark, data_dir)), LOOKUPS)


def shared_feature_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One feature lookup for liked and desired features, ids by first appearance."""
    return N.build_shared_lookup(main_set(labelled_rows(spark, data_dir)), FEATURE_COLUMNS, "user_id")


def report_feature_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shared feature lookup in id order."""
    return shared_feature_lookup(spark, data_dir).orderBy("id")


def load_relational(tables: dict[str, DataFrame], namespace: str) -> dict[str, DataFrame]:
    """Replace the relational tables under ``namespace`` (a folder, created if absent), lookups
    before users; then verify the declared keys (primary, unique, foreign) and fail on any
    violation. Returns the stored tables."""
    write_tables({n: tables[n] for n in RELATIONAL_TABLES}, namespace)
    stored = read_tables(tables["users"].sparkSession, namespace, RELATIONAL_TABLES)
    spec = [c for c in CONSTRAINTS if c[0] in RELATIONAL_TABLES and c[2] != "max_length"]
    bad = V.check_constraints(stored, spec).where("violation_count > 0").collect()
    refs = [r for r in REFERENCES if r[0] == "users"]
    orphans = V.check_references(stored, refs).where("orphan_count > 0").collect()
    if bad or orphans:
        raise ValueError(f"key violations after load: {bad + orphans}")
    return stored


def normalize_user_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the main set into lookups and users, load them into this run's namespace with
    keys checked, and return the stored users table."""
    tables = relational_model(main_set(labelled_rows(spark, data_dir)))
    stored = load_relational(tables, run_dir(spark, "relational"))
    return stored["users"]


def report_denormalize_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide main-set table rebuilt from the normalized model, in user order."""
    return denormalized_users(relational_model(main_set(labelled_rows(spark, data_dir))))


def report_country_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct names of the countries lookup, sorted by code point."""
    lookups = N.build_lookups(main_set(labelled_rows(spark, data_dir)), {"countries": "country"})
    return lookups.select("name").distinct().orderBy("name")


def report_feature_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature: users who like it most and who want it next (independent counts, zero when
    none), largest total first. Counts are aggregated before they meet the lookup."""
    tables = relational_model(main_set(labelled_rows(spark, data_dir)))
    users = tables["users"]
    liked = users.groupBy(F.col("liked_feature_id").alias("id")).agg(
        F.count(F.lit(1)).alias("liked_count")
    )
    desired = users.groupBy(F.col("desired_feature_id").alias("id")).agg(
        F.count(F.lit(1)).alias("desired_count")
    )
    out = tables["features"].join(liked, "id", "left").join(desired, "id", "left")
    return out.select(
        F.col("name").alias("feature"),
        F.coalesce("liked_count", F.lit(0)).cast("long").alias("liked_count"),
        F.coalesce("desired_count", F.lit(0)).cast("long").alias("desired_count"),
    ).orderBy(F.desc(F.col("liked_count") + F.col("desired_count")), "feature")


def check_columns_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column names of the stored export (but its export time) against the rebuilt wide table's,
    position by position."""
    stored = [c for c in stored_export(spark, data_dir).columns if c != "exported_at"]
    return V.compare_columns(spark, stored, report_denormalize_users(spark, data_dir).columns)


def check_rows_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mismatches per column between the main set and its rebuilt wide table."""
    main = main_set(labelled_rows(spark, data_dir))
    rebuilt = denormalized_users(relational_model(main))
    return V.reconcile(main, rebuilt, "user_id")


def split_integrity(clean: DataFrame, main: DataFrame, holdout: DataFrame) -> DataFrame:
    """Sizes of the clean set and both split sets, their overlap and what neither holds."""
    sets = {"_c": clean, "_m": main, "_h": holdout}
    rows = [ids.select("user_id", *[F.lit(int(c == name)).alias(c) for c in sets]) for name, ids in sets.items()]
    per_user = reduce(DataFrame.unionByName, rows).groupBy("user_id").agg(*[F.sum(c).alias(c) for c in sets])
    totals = per_user.agg(
        F.sum("_c").alias("clean_count"),
        F.sum("_m").alias("main_count"),
        F.sum("_h").alias("holdout_count"),
        F.count_if(F.expr("_m > 0 AND _h > 0")).alias("overlap_count"),
        F.count_if(F.expr("_c > 0 AND _m = 0 AND _h = 0")).alias("missing_count"),
    )
    return totals.select(
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in
          ["clean_count", "main_count", "holdout_count", "overlap_count", "missing_count"]],
        F.bround(F.lit(HOLDOUT_FRACTION) * F.col("clean_count"), 0).cast("long").alias("expected_holdout"),
    )


def check_split_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the main and holdout sets, as read back from their files, against the clean users."""
    out = run_dir(spark, "checked-split")
    clean = clean_and_split(spark, data_dir, out)
    main, holdout = (read_csv(spark, f"{out}/{part}", CLEAN_SCHEMA) for part in ("main", "holdout"))
    return split_integrity(clean, main, holdout)


def _all_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The relational model of the main set and the star over all clean rows, both loaded from one
    cleaned copy of the export."""
    from starmart.plans.star import STAR_TABLES, star_tables

    labelled = labelled_rows(spark, data_dir)
    rel = relational_model(main_set(labelled))
    star = star_tables(spark, data_dir, users=labelled.drop("split"))
    root = run_dir(spark, "loaded")
    write_tables({**{n: rel[n] for n in RELATIONAL_TABLES}, **star}, root)
    return read_tables(spark, root, RELATIONAL_TABLES + STAR_TABLES)


def check_table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of every star and relational table after a load."""
    return V.table_counts(_all_tables(spark, data_dir))


def check_column_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary key, unique, not-null and length violations of the loaded tables."""
    return V.check_constraints(_all_tables(spark, data_dir), CONSTRAINTS)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and orphaned foreign keys of users and the fact."""
    return V.check_references(_all_tables(spark, data_dir), REFERENCES)



# Reference SQL (DuckDB) for the jobs above; see starmart.plans.sql_parts.

_LOOKUP_CTES = Q.SPLIT_CTES + """,
lookups AS (
  SELECT lookup, CAST(row_number() OVER (PARTITION BY lookup ORDER BY name) AS INT) AS id, name
  FROM (
    """ + " UNION ".join(
    f"SELECT DISTINCT '{name}' AS lookup, {col} AS name FROM main WHERE {col} IS NOT NULL"
    for name, col in LOOKUPS.items()
) + """)),
feature_first AS (
  SELECT name, min(struct_pack(col := col, pos := pos)) AS first_seen FROM (
    SELECT most_liked_feature AS name, 0 AS col, min(user_id) AS pos FROM main GROUP BY 1
    UNION ALL
    SELECT desired_future_feature, 1, min(user_id) FROM main GROUP BY 1) GROUP BY name),
features AS (
  SELECT CAST(row_number() OVER (ORDER BY first_seen.col, first_seen.pos, name) AS INT) AS id, name
  FROM feature_first),
users AS (
  SELECT m.user_id, m.age, m.signup_date, m.subscription_status, m.months_inactive,
         m.inactive_3_months_flag, m.ad_interaction, m.ad_conversion_to_subscription AS ad_conversion,
         m.music_suggestion_rating_1_to_5 AS suggestion_rating,
         m.avg_listening_hours_per_week AS listening_hours, m.playlists_created,
         m.avg_skips_per_day AS skips_per_day,
         lc.id AS country_id, ls.id AS sub_type_id, lg.id AS genre_id, ld.id AS device_id,
         fl.id AS liked_feature_id, fd.id AS desired_feature_id
  FROM main m
  JOIN lookups lc ON lc.lookup = 'countries' AND lc.name = m.country
  JOIN lookups ls ON ls.lookup = 'subscription_types' AND ls.name = m.subscription_type
  JOIN lookups lg ON lg.lookup = 'genres' AND lg.name = m.favorite_genre
  JOIN lookups ld ON ld.lookup = 'devices' AND ld.name = m.primary_device
  JOIN features fl ON fl.name = m.most_liked_feature
  JOIN features fd ON fd.name = m.desired_future_feature)
"""

BUILD_LOOKUP_TABLES_SQL = f"WITH {_LOOKUP_CTES} SELECT * FROM lookups"

SHARED_FEATURE_LOOKUP_SQL = f"WITH {_LOOKUP_CTES} SELECT * FROM features"

REPORT_FEATURE_LIST_SQL = SHARED_FEATURE_LOOKUP_SQL

REPORT_COUNTRY_LIST_SQL = f"WITH {Q.SPLIT_CTES} SELECT DISTINCT country AS name FROM main"

NORMALIZE_USER_MODEL_SQL = f"WITH {_LOOKUP_CTES} SELECT * FROM users"

REPORT_DENORMALIZE_USERS_SQL = f"WITH {Q.SPLIT_CTES} SELECT * FROM main"

REPORT_FEATURE_DEMAND_SQL = f"""
WITH {_LOOKUP_CTES}
SELECT f.name AS feature,
       (SELECT count(*) FROM users u WHERE u.liked_feature_id = f.id) AS liked_count,
       (SELECT count(*) FROM users u WHERE u.desired_feature_id = f.id) AS desired_count
FROM features f
"""

CHECK_COLUMNS_MATCH_SQL = "SELECT * FROM (VALUES " + ", ".join(
    f"({i + 1}, '{c}', '{c}', true)" for i, c in enumerate(SOURCE_COLUMNS)
) + ") t(position, expected_name, actual_name, matches)"

CHECK_ROWS_MATCH_SQL = "SELECT * FROM (VALUES " + ", ".join(
    f"('{c}', CAST(0 AS BIGINT))" for c in SOURCE_COLUMNS
) + ") t(column_name, mismatch_count)"

CHECK_SPLIT_INTEGRITY_SQL = f"""
WITH {Q.SPLIT_CTES}
SELECT (SELECT count(*) FROM clean) AS clean_count,
       (SELECT count(*) FROM split WHERE split = 'main') AS main_count,
       (SELECT count(*) FROM split WHERE split = 'holdout') AS holdout_count,
       CAST(0 AS BIGINT) AS overlap_count,
       (SELECT count(*) FROM clean WHERE user_id NOT IN (SELECT user_id FROM split)) AS missing_count,
       CAST(round(0.2 * (SELECT count(*) FROM clean)) AS BIGINT) AS expected_holdout
"""

_ALL_TABLES_CTES = _LOOKUP_CTES + "," + Q.STAR_TAIL_CTES

CHECK_TABLE_COUNTS_SQL = f"""
WITH {_ALL_TABLES_CTES}
SELECT 'countries' AS table_name, count(*) AS row_count FROM lookups WHERE lookup = 'countries'
UNION ALL SELECT 'subscription_types', count(*) FROM lookups WHERE lookup = 'subscription_types'
UNION ALL SELECT 'genres', count(*) FROM lookups WHERE lookup = 'genres'
UNION ALL SELECT 'devices', count(*) FROM lookups WHERE lookup = 'devices'
UNION ALL SELECT 'features', count(*) FROM features
UNION ALL SELECT 'users', count(*) FROM users
UNION ALL SELECT 'dim_country', count(*) FROM dim_country
UNION ALL SELECT 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'dim_subscription', count(*) FROM dim_subscription
UNION ALL SELECT 'dim_engagement', count(*) FROM dim_engagement
UNION ALL SELECT 'fact_user_activity', count(*) FROM fact
"""


def _constraint_sql(table: str, column: str, rule: str, limit) -> str:
    source = {
        "countries": "(SELECT id, name FROM lookups WHERE lookup = 'countries')",
        "subscription_types": "(SELECT id, name FROM lookups WHERE lookup = 'subscription_types')",
        "genres": "(SELECT id, name FROM lookups WHERE lookup = 'genres')",
        "devices": "(SELECT id, name FROM lookups WHERE lookup = 'devices')",
        "fact_user_activity": "fact",
    }.get(table, table)
    if rule == "not_null":
        count = f"count(*) FILTER (WHERE {column} IS NULL)"
    elif rule == "unique":
        count = f"count({column}) - count(DISTINCT {column})"
    else:
        count = f"count(*) FILTER (WHERE length({column}) > {limit})"
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule, "
        f"CAST({count} AS BIGINT) AS violation_count FROM {source}"
    )


CHECK_COLUMN_CONSTRAINTS_SQL = f"WITH {_ALL_TABLES_CTES} " + " UNION ALL ".join(
    _constraint_sql(*c) for c in CONSTRAINTS
)


def _reference_sql(child: str, col: str, parent: str, pkey: str) -> str:
    names = {"fact_user_activity": "fact"}
    lookups = ("countries", "subscription_types", "genres", "devices")
    parent_rel = (
        f"(SELECT id FROM lookups WHERE lookup = '{parent}')" if parent in lookups
        else names.get(parent, parent)
    )
    return (
        f"SELECT '{child}' AS child_table, '{col}' AS child_column, '{parent}' AS parent_table, "
        f"count(*) FILTER (WHERE {col} IS NULL) AS null_count, "
        f"count(*) FILTER (WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pkey} FROM {parent_rel})) "
        f"AS orphan_count FROM {names.get(child, child)}"
    )


CHECK_FOREIGN_KEYS_SQL = f"WITH {_ALL_TABLES_CTES} " + " UNION ALL ".join(
    _reference_sql(*r) for r in REFERENCES
)
