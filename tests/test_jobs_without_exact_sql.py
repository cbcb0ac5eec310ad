"""Jobs whose results depend on the run or are estimates: checked against exact brute-force
answers, held-out accuracy and the invariants their purpose states."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from starmart.plans import analytics, cleaning, star
from starmart.plans.cleaning import CLEAN_USER_ROWS_SQL
from starmart.plans.sql_parts import canon_ctes, CLEAN_CTES
from starmart.schema import RAW_SCHEMA, SOURCE_COLUMNS
from tests.compare import duckdb_rows


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


def test_versioned_dimensions_share_one_as_of(spark, small):
    for job, key in [
        (star.build_dim_country, "country_tk"),
        (star.build_dim_subscription, "subscription_tk"),
        (star.build_dim_engagement, "engagement_tk"),
    ]:
        rows = job(spark, small).collect()
        assert sorted(r[key] for r in rows) == list(range(1, len(rows) + 1))
        assert len({r.date_from for r in rows}) == 1
        assert all(r.version == 1 and r.date_to is None for r in rows)


def test_country_by_key(spark, small):
    dim = {r.country_tk: r for r in star.build_dim_country(spark, small).collect()}
    got = star.report_country_by_key(spark, small).collect()
    assert sorted(r.country_tk for r in got) == [1, 4]
    assert all(r.name == dim[r.country_tk].name for r in got)


def test_subscription_members_match_clean_rows(spark, small):
    cols, rows = duckdb_rows(
        small, f"WITH {CLEAN_CTES} SELECT DISTINCT subscription_type, subscription_status FROM clean"
    )
    members = star.build_dim_subscription(spark, small).orderBy("subscription_tk").collect()
    assert [(r.type_name, r.status) for r in members] == sorted(rows)
    assert all(r.subscription_id == r.subscription_tk for r in members)


def test_schema_and_headers(spark, small):
    got = [(r.position, r.column_name, r.data_type) for r in cleaning.profile_schema(spark, small).collect()]
    assert got == [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(RAW_SCHEMA.fields)]
    assert got[-1][2] == "timestamp_ntz"
    assert cleaning.normalize_column_names(spark, small).columns == [f.name for f in RAW_SCHEMA.fields]


def test_approx_distinct_within_ten_percent(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    exact_cols, exact = duckdb_rows(
        data_dir,
        "WITH " + canon_ctes("user_behaviour_raw")
        + " SELECT canonical_name, count(DISTINCT user_id) FROM canon GROUP BY 1",
    )
    exact = dict(exact)
    got = {r.canonical_name: r.approx_users for r in analytics.approx_distinct_users_by_country(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for name, n in exact.items():
        assert abs(got[name] - n) <= 0.1 * n, (name, got[name], n)


def test_approx_quantiles_rank_error(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    cols, rows = duckdb_rows(data_dir, CLEAN_USER_ROWS_SQL)
    hours_at = cols.index("avg_listening_hours_per_week")
    device_at = cols.index("primary_device")
    groups: dict[str, list[float]] = {}
    for r in rows:
        groups.setdefault(r[device_at], []).append(r[hours_at])
    got = analytics.approx_listening_hours_quantiles(spark, data_dir).collect()
    assert {r.primary_device for r in got} == set(groups)
    for r in got:
        values = sorted(groups[r.primary_device])
        n = len(values)
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            exact_rank = next(i for i, x in enumerate(values) if i + 1 >= q * n)
            ranks = [i for i, x in enumerate(values) if x == v]
            assert ranks, (r.primary_device, q, v)
            assert min(abs(i - exact_rank) for i in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_clean_conflicts_reported(spark, data_root, scale):
    small = f"{data_root}/{scale}"
    out = f"{spark.sparkContext.getCheckpointDir()}/clean-report-test-{scale}"
    clean = cleaning.clean_user_rows(spark, small, report_dir=out)
    stored = T.StructType(
        list(clean.schema.fields)
        + [T.StructField("exported_at", T.TimestampNTZType()), T.StructField("outcome", T.StringType())]
    )
    conflicts = spark.read.schema(stored).parquet(out).where("outcome = 'conflict'")
    assert clean.columns == SOURCE_COLUMNS
    assert clean.join(conflicts, "user_id").count() == 0
    con = duckdb.connect()
    con.execute(f"CREATE VIEW user_behaviour_raw AS SELECT * FROM read_parquet('{small}/user_behaviour_raw.parquet')")
    expected = con.sql(
        f"WITH {CLEAN_CTES} SELECT count(DISTINCT user_id) FROM latest WHERE user_id NOT IN (SELECT user_id FROM clean)"
    ).fetchall()[0][0]
    assert conflicts.select(F.countDistinct("user_id")).first()[0] == expected


def test_quarantine_passing_rows_reach_clean_table(spark, odd):
    from starmart.plans.cleaning import INGEST_EXPORT_WITH_QUARANTINE_SQL
    from starmart.session import run_dir

    out = run_dir(spark, "test-ingest")
    failing = cleaning.ingest_with_quarantine(spark, odd, out)
    raw_rows = spark.read.parquet(f"{odd}/user_behaviour_raw.parquet").count()
    accepted = spark.read.parquet(f"{out}/accepted")
    assert failing.count() + accepted.count() == raw_rows
    passing_sql = (
        "(SELECT * FROM user_behaviour_raw EXCEPT ALL SELECT * EXCLUDE (reason) FROM ("
        + INGEST_EXPORT_WITH_QUARANTINE_SQL
        + "))"
    )
    sql = f"WITH {CLEAN_CTES.replace('FROM user_behaviour_raw', 'FROM ' + passing_sql, 1)} SELECT * FROM clean"
    cols, rows = duckdb_rows(odd, sql)
    clean = spark.read.parquet(f"{out}/clean")
    from tests.compare import diff

    assert diff(clean.columns, clean.collect(), cols, rows) is None
