"""Profiling, cleaning, splitting and data-quality jobs over the raw export and the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import canonical_country, continent_of, fold, iso_date, parse_day
from starmart.operators import clean as C
from starmart.operators import profile as P
from starmart.operators.sample import split_exact
from starmart.plans import sql_parts as Q
from starmart.plans.inputs import (
    HOLDOUT_FRACTION,
    SPLIT_SEED,
    change_feed,
    clean_rows,
    country_table,
    raw_export,
    stored_export,
)
from starmart.schema import (
    CATEGORICAL_COLUMNS,
    CLEAN_SCHEMA,
    RAW_COLUMNS,
    RAW_SCHEMA,
    SOURCE_COLUMNS,
)
from starmart.session import materialize, run_dir
from starmart.sources.files import read_csv, read_text_csv, write_csv


def profile_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows (repeats included) and columns of the raw export."""
    return P.shape(stored_export(spark, data_dir))


def profile_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, name and type of each raw export column."""
    return P.schema_table(stored_export(spark, data_dir))


def profile_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values (NULL, NaN) per raw column, only columns that have some."""
    return P.null_counts(stored_export(spark, data_dir))


def profile_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values of each categorical raw column, NULL counted as a value."""
    return P.distinct_values(raw_export(spark, data_dir), CATEGORICAL_COLUMNS)


def profile_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of every non-NULL value of each categorical raw column."""
    return P.value_counts(raw_export(spark, data_dir), CATEGORICAL_COLUMNS)


def profile_duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surplus copies of whole rows in the raw export."""
    return P.duplicate_count(stored_export(spark, data_dir))


def profile_user_export(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """First look at a new export: per column position, type, missing and distinct values.

    The profile is computed once and saved as a Parquet report (under this run's folder unless
    ``report_dir`` is given); the returned DataFrame reads that report.
    """
    profile = P.profile_columns(stored_export(spark, data_dir))
    target = report_dir or run_dir(spark, "profile")
    path = f"{target}/profile_user_export"
    profile.coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def normalize_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw export with headers in lower case and spaces as underscores."""
    return C.normalize_column_names(stored_export(spark, data_dir))


def parse_signup_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw signup text with the day it names (or NULL) and its ISO text."""
    texts = raw_export(spark, data_dir).select(F.col("signup_date").alias("raw_value"))
    distinct = texts.where(F.col("raw_value").isNotNull()).distinct()
    day = parse_day("raw_value")
    return distinct.select("raw_value", day.alias("signup_date"), iso_date(day).alias("iso_text"))


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with no NULL in any column and no NaN hours, unchanged, repeats kept."""
    return C.drop_incomplete(raw_export(spark, data_dir))


def dedup_user_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw rows over all 19 columns."""
    return C.dedup_rows(raw_export(spark, data_dir))


def latest_row_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """One raw row per user: latest export, ties by the other columns in order."""
    raw = raw_export(spark, data_dir)
    ties = [c for c in RAW_COLUMNS if c not in ("user_id", "exported_at")]
    return C.latest_per_key(raw, "user_id", "exported_at", ties)


def clean_user_rows(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """One valid row per user; users with conflicting latest exports are reported and dropped.

    The per-user reduction runs once and is written in one pass with an ``outcome`` column
    ('clean' or 'conflict', the conflict report) under this run's folder or ``report_dir``; the
    clean rows are returned from storage (the outcome filter is pushed into the scan).
    """
    target = report_dir or run_dir(spark, "clean")
    outcomes = C.clean_and_conflicts(raw_export(spark, data_dir))
    outcomes.write.mode("overwrite").parquet(target)
    stored = spark.read.schema(outcomes.schema).parquet(target)
    return stored.where(F.col("outcome") == "clean").select(*SOURCE_COLUMNS)


def holdout_sample_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """User ids of the exact, seeded 20% holdout sample of clean users."""
    ids = clean_rows(spark, data_dir, stored=True).select("user_id")
    labelled = split_exact(ids, "user_id", fraction=HOLDOUT_FRACTION, seed=SPLIT_SEED)
    return labelled.where("split = 'holdout'").select("user_id")


def split_export(raw: DataFrame, out_dir: str) -> DataFrame:
    """Clean a raw export, split it 80/20, write both sets as headered CSV folders
    (``<out_dir>/main``, ``<out_dir>/holdout``) and a step-count report; return the labelled rows.

    The clean rows are stored once; labels are a filter over them."""
    clean = materialize(C.clean_users(raw), "clean-users")
    labelled = split_exact(clean, "user_id", fraction=HOLDOUT_FRACTION, seed=SPLIT_SEED)
    for part in ("main", "holdout"):
        write_csv(labelled.where(F.col("split") == part).drop("split"), f"{out_dir}/{part}")
    export_step_counts(raw, labelled).write.mode("overwrite").parquet(f"{out_dir}/step_counts")
    return labelled


def prepare_csv_export(spark: SparkSession, csv_path: str, out_dir: str) -> DataFrame:
    """Take a raw CSV export with hand-typed headers through cleaning and the split.

    Headers are normalized (two that become equal stop the job), cells with a marker for a missing value
    become NULL, and the columns of the export get their types; a number or time that can't be read
    counts as missing. The file is parsed once. Then as ``split_export``.
    """
    text = read_text_csv(spark, csv_path, C.normalized_names)
    typed = text.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in RAW_SCHEMA.fields])
    return split_export(materialize(typed, "csv-export"), out_dir)


def clean_and_split(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """``split_export`` of the stored raw export."""
    return split_export(raw_export(spark, data_dir), out_dir)


def clean_and_split_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and split the export into CSV files under this run's folder; the labelled rows."""
    return clean_and_split(spark, data_dir, run_dir(spark, "split"))


def _rows_per_time(raw: DataFrame) -> DataFrame:
    """(user_id, exported_at, _rows, _copies): distinct rows and all rows of each user and export.
    Rows are told apart by their digests, so a user's many rows are counted before they are shuffled
    and none is shuffled whole. Half a digest will do, since only rows of one export of a user are compared."""
    rows = raw.select("user_id", "exported_at", C.row_digest(RAW_COLUMNS)["a"].alias("_row"))
    per_row = rows.groupBy("user_id", "exported_at", "_row").agg(F.count(F.lit(1)).alias("_copies"))
    return per_row.groupBy("user_id", "exported_at").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("_copies").alias("_copies")
    )


def export_step_counts(raw: DataFrame, labelled: DataFrame) -> DataFrame:
    """Row counts of a raw export after each cleaning and split step.

    raw, complete (no missing value after date parsing), distinct (no exact repeats), latest
    (distinct rows at each user's latest export), clean (users whose latest export is one row),
    then main and holdout of the split. Distinct rows are counted per (user, export time) in
    one aggregation; the later counts come from that small table.
    """
    parsed = C.parse_signup(raw)
    complete = C.drop_incomplete(parsed, SOURCE_COLUMNS)
    per_time = _rows_per_time(complete)
    per_user = per_time.groupBy("user_id").agg(
        F.max(F.struct("exported_at", "_rows")).alias("_latest"),
        F.sum("_rows").alias("_rows"),
        F.sum("_copies").alias("_copies"),
    )
    funnel = per_user.agg(
        F.sum("_copies").alias("complete"),
        F.sum("_rows").alias("distinct"),
        F.sum("_latest._rows").alias("latest"),
        F.count_if(F.col("_latest._rows") == 1).alias("clean"),
    )
    split = labelled.agg(
        F.count_if(F.col("split") == "main").alias("main"),
        F.count_if(F.col("split") == "holdout").alias("holdout"),
    )
    counts = raw.agg(F.count(F.lit(1)).alias("raw")).crossJoin(funnel).crossJoin(split)
    steps = ["raw", "complete", "distinct", "latest", "clean", "main", "holdout"]
    out = counts.unpivot([], steps, "step", "v").withColumn("step_no", F.array_position(F.array(*map(F.lit, steps)), F.col("step")))
    return out.select(
        F.col("step_no").cast("int"), "step", F.coalesce(F.col("v"), F.lit(0)).cast("long").alias("row_count")
    )


def cleaning_step_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts after each cleaning and split step, to audit what each step removes."""
    ids = clean_rows(spark, data_dir, stored=True).select("user_id")
    labelled = split_exact(ids, "user_id", fraction=HOLDOUT_FRACTION, seed=SPLIT_SEED)
    return export_step_counts(raw_export(spark, data_dir), labelled)


def country_continent_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw country spelling with its canonical name and continent."""
    values = raw_export(spark, data_dir).select(F.col("country").alias("country_value"))
    distinct = values.where(F.col("country_value").isNotNull()).distinct()
    return distinct.select(
        "country_value",
        canonical_country("country_value").alias("canonical_name"),
        continent_of("country_value").alias("continent"),
    )


def unmatched_country_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw country values whose fold matches no country-table name, with their row counts.

    Values are counted first (one partial aggregation) and only the distinct values are matched
    against the folded country names.
    """
    counted = (
        raw_export(spark, data_dir)
        .where(F.col("country").isNotNull())
        .groupBy(F.col("country").alias("country_value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    known = country_table(spark, data_dir).select(fold("name").alias("_fold")).distinct()
    return counted.join(known, fold("country_value") == F.col("_fold"), "left_anti")


def duplicate_user_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with two or more distinct raw rows: their rows, distinct rows, and whether two
    distinct rows share the user's latest export time."""
    raw = raw_export(spark, data_dir)
    per_time = _rows_per_time(raw)
    per_user = per_time.groupBy("user_id").agg(
        F.sum("_copies").alias("row_count"),
        F.sum("_rows").alias("distinct_rows"),
        F.max(F.struct("exported_at", "_rows")).alias("_latest"),
    )
    return per_user.where(F.col("distinct_rows") >= 2).select(
        "user_id",
        F.col("row_count").cast("long"),
        F.col("distinct_rows").cast("long"),
        (F.col("_latest._rows") >= 2).alias("same_time_conflict"),
    )


def orphan_profile_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct change events of users absent from the whole raw export."""
    known = raw_export(spark, data_dir).select("user_id").distinct()
    events = change_feed(spark, data_dir).select("update_id", "user_id", "op", "changed_at")
    distinct = events.dropDuplicates(["update_id"])
    return distinct.join(known, "user_id", "left_anti").select(
        "update_id", "user_id", F.lower("op").alias("op"), "changed_at"
    )


def inactivity_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean users whose three-month inactivity flag disagrees with their months inactive."""
    users = clean_rows(spark, data_dir)
    expected = F.when(F.col("months_inactive") >= 3, 1).otherwise(0)
    return users.where(F.col("inactive_3_months_flag") != expected).select(
        "user_id", "months_inactive", "inactive_3_months_flag"
    )


def ingest_with_quarantine(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Validate every raw row on arrival.

    Failing rows, unchanged and with the first rule they break, go to ``<out_dir>/quarantine``;
    passing rows go to ``<out_dir>/accepted`` and on through the cleaning rules into the clean
    table ``<out_dir>/clean``. The rows are tagged once and written once; both outputs read that
    stored copy. Returns the quarantine table.
    """
    raw = raw_export(spark, data_dir)
    tagged = materialize(raw.withColumn("reason", C.quarantine_reason(raw)), "validated")
    failing = tagged.where(F.col("reason").isNotNull())
    passing = tagged.where(F.col("reason").isNull()).drop("reason")
    failing.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    passing.write.mode("overwrite").parquet(f"{out_dir}/accepted")
    C.clean_users(spark.read.parquet(f"{out_dir}/accepted")).write.mode("overwrite").parquet(
        f"{out_dir}/clean"
    )
    return spark.read.parquet(f"{out_dir}/quarantine")


def ingest_export_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine failing raw rows (with a reason) under this run's folder; the quarantine."""
    return ingest_with_quarantine(spark, data_dir, run_dir(spark, "ingest"))


def export_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean users as a headered CSV folder and read them back with the declared
    schema (no inference)."""
    path = f"{run_dir(spark, 'csv')}/clean_users"
    write_csv(clean_rows(spark, data_dir), path)
    return read_csv(spark, path, CLEAN_SCHEMA)


# Reference SQL (DuckDB) for the jobs above; see starmart.plans.sql_parts.

_RAW_LIST = ", ".join(RAW_COLUMNS)

PROFILE_SHAPE_SQL = "SELECT count(*) AS row_count, CAST(19 AS INT) AS column_count FROM user_behaviour_raw"

PROFILE_NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS missing_count FROM user_behaviour_raw "
    f"WHERE {c} IS NULL" + (f" OR isnan({c})" if c == "avg_listening_hours_per_week" else "")
    + " HAVING count(*) > 0"
    for c in RAW_COLUMNS
)

PROFILE_DISTINCT_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END)"
    f" AS distinct_count FROM user_behaviour_raw"
    for c in CATEGORICAL_COLUMNS
)

PROFILE_VALUE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS frequency FROM user_behaviour_raw "
    f"WHERE {c} IS NOT NULL GROUP BY {c}"
    for c in CATEGORICAL_COLUMNS
)

PROFILE_DUPLICATE_COUNT_SQL = (
    "SELECT (SELECT count(*) FROM user_behaviour_raw) - "
    "(SELECT count(*) FROM (SELECT DISTINCT * FROM user_behaviour_raw)) AS duplicate_count"
)

PROFILE_USER_EXPORT_SQL = " UNION ALL ".join(
    f"SELECT CAST({i + 1} AS INT) AS position, '{c}' AS column_name, '{t}' AS data_type, "
    f"count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR isnan({c})" if t == "double" else "")
    + f") AS null_count, count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS distinct_count, "
    f"count(*) AS row_count FROM user_behaviour_raw"
    for i, (c, t) in enumerate(
        [(f.name, f.dataType.simpleString()) for f in RAW_SCHEMA.fields]
    )
)

PARSE_SIGNUP_DATES_SQL = f"""
SELECT raw_value, {Q.day('raw_value')} AS signup_date, strftime({Q.day('raw_value')}, '%Y-%m-%d') AS iso_text
FROM (SELECT DISTINCT signup_date AS raw_value FROM user_behaviour_raw WHERE signup_date IS NOT NULL)
"""

DROP_INCOMPLETE_ROWS_SQL = (
    "SELECT * FROM user_behaviour_raw WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in RAW_COLUMNS)
    + " AND NOT isnan(avg_listening_hours_per_week)"
)

DEDUP_USER_ROWS_SQL = "SELECT DISTINCT * FROM user_behaviour_raw"

LATEST_ROW_PER_USER_SQL = (
    "SELECT * FROM user_behaviour_raw QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY "
    "exported_at DESC, "
    + ", ".join(f"{c} ASC NULLS FIRST" for c in RAW_COLUMNS if c not in ("user_id", "exported_at"))
    + ") = 1"
)

CLEAN_USER_ROWS_SQL = f"WITH {Q.CLEAN_CTES} SELECT * FROM clean"

HOLDOUT_SAMPLE_IDS_SQL = f"WITH {Q.SPLIT_CTES} SELECT user_id FROM split WHERE split = 'holdout'"

CLEAN_AND_SPLIT_USERS_SQL = f"WITH {Q.SPLIT_CTES} SELECT * FROM split"

CLEANING_STEP_COUNTS_SQL = f"""
WITH {Q.SPLIT_CTES}
SELECT * FROM (VALUES
  (1, 'raw', (SELECT count(*) FROM user_behaviour_raw)),
  (2, 'complete', (SELECT count(*) FROM complete_rows)),
  (3, 'distinct', (SELECT count(*) FROM distinct_rows)),
  (4, 'latest', (SELECT count(*) FROM latest)),
  (5, 'clean', (SELECT count(*) FROM clean)),
  (6, 'main', (SELECT count(*) FROM split WHERE split = 'main')),
  (7, 'holdout', (SELECT count(*) FROM split WHERE split = 'holdout'))
) t(step_no, step, row_count)
"""

COUNTRY_CONTINENT_MAPPING_SQL = f"""
WITH {Q.SEED_CTE}
SELECT v.country_value, coalesce(seed.name, {Q.initcap(Q.strip('v.country_value'))}) AS canonical_name,
       coalesce(seed.continent, 'Unknown') AS continent
FROM (SELECT DISTINCT country AS country_value FROM user_behaviour_raw WHERE country IS NOT NULL) v
LEFT JOIN seed ON seed.fold = {Q.fold('v.country_value')}
"""

UNMATCHED_COUNTRY_VALUES_SQL = f"""
SELECT country AS country_value, count(*) AS row_count FROM user_behaviour_raw
WHERE country IS NOT NULL
  AND {Q.fold('country')} NOT IN (SELECT {Q.fold('name')} FROM country_source)
GROUP BY country
"""

DUPLICATE_USER_CONFLICTS_SQL = """
WITH d AS (SELECT *, count(*) AS copies FROM user_behaviour_raw GROUP BY ALL),
u AS (
  SELECT user_id, sum(copies) AS row_count, count(*) AS distinct_rows,
         count(*) FILTER (WHERE exported_at = mx) AS at_latest
  FROM (SELECT *, max(exported_at) OVER (PARTITION BY user_id) AS mx FROM d) GROUP BY user_id)
SELECT user_id, CAST(row_count AS BIGINT) AS row_count, distinct_rows, at_latest >= 2 AS same_time_conflict
FROM u WHERE distinct_rows >= 2
"""

ORPHAN_PROFILE_UPDATES_SQL = """
SELECT DISTINCT update_id, user_id, lower(op) AS op, changed_at FROM profile_updates
WHERE user_id NOT IN (SELECT user_id FROM user_behaviour_raw)
"""

INACTIVITY_FLAG_AUDIT_SQL = f"""
WITH {Q.CLEAN_CTES}
SELECT user_id, months_inactive, inactive_3_months_flag FROM clean
WHERE inactive_3_months_flag IS DISTINCT FROM (CASE WHEN months_inactive >= 3 THEN 1 ELSE 0 END)
"""

INGEST_EXPORT_WITH_QUARANTINE_SQL = f"""
SELECT * FROM (
  SELECT *, CASE
    WHEN {" OR ".join(f"{c} IS NULL" for c in SOURCE_COLUMNS)} OR isnan(avg_listening_hours_per_week)
      THEN 'missing_value'
    WHEN ({Q.day('signup_date')}) IS NULL THEN 'bad_date'
    WHEN age < 0 OR age > 120 OR music_suggestion_rating_1_to_5 < 1 OR music_suggestion_rating_1_to_5 > 5
      OR inactive_3_months_flag NOT IN (0, 1) OR months_inactive < 0
      OR avg_listening_hours_per_week < 0 OR playlists_created < 0 OR avg_skips_per_day < 0
      THEN 'out_of_range' END AS reason
  FROM user_behaviour_raw) WHERE reason IS NOT NULL
"""

EXPORT_CSV_ROUND_TRIP_SQL = CLEAN_USER_ROWS_SQL
