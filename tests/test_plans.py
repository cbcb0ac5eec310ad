"""Plan shapes that matter at scale: no Python in the row path, partial aggregation for the
per-user rules, range partitioning for large numbering, broadcast dimension lookups."""

from __future__ import annotations

import pytest

from starmart.operators import star as S
from starmart.operators.clean import clean_users
from starmart.operators.keys import number_rows
from starmart.plans import analytics, changes, cleaning, inputs, normalized

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        cleaning.clean_user_rows,
        cleaning.cleaning_step_counts,
        cleaning.profile_user_export,
        normalized.report_denormalize_users,
        changes.upsert_user_profiles,
        changes.user_profile_history_scd2,
        analytics.users_rollup_continent_country,
    ],
)
def test_jobs_run_without_python_udfs(spark, data_root, job):
    text = plan_text(job(spark, f"{data_root}/sf0.001"))
    assert not any(node in text for node in PYTHON_NODES)


def test_per_user_rules_aggregate_map_side(spark, data_root):
    raw = inputs.raw_export(spark, f"{data_root}/sf0.001")
    text = plan_text(clean_users(raw))
    assert "partial_max" in text and "partial_min" in text
    assert "Window" not in text


def test_large_numbering_is_range_partitioned(spark):
    df = spark.range(5000).selectExpr("id % 3 AS k", "id AS uid")
    numbered = number_rows(df, ["k", "uid"], "n")
    text = plan_text(numbered)
    assert "SinglePartition" not in text.split("BroadcastExchange")[0]
    assert sorted(r.n for r in numbered.collect()) == list(range(1, 5001))


def test_fact_lookups_are_broadcast(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    users = inputs.clean_rows(spark, data_dir, stored=True)
    star = S.build_star(users, inputs.country_table(spark, data_dir), S.run_as_of())
    rows = S.resolve_fact_keys(
        users, star["dim_country"], star["dim_date"], star["dim_subscription"], star["dim_engagement"]
    )
    text = plan_text(rows)
    assert text.count("BroadcastHashJoin") >= 4
    assert "SortMergeJoin" not in text
