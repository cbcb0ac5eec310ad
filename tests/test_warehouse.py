"""Stored warehouses: replacing tables in one step, changing the star, its summary, erasure, versions."""

from __future__ import annotations

import datetime
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.operators import history as H
from starmart.plans import warehouse as W
from starmart.plans.inputs import clean_rows, events
from starmart.plans.star import STAR_TABLES
from starmart.session import scratch_path
from starmart.sources.versions import purge_old_versions, read_current, replace_tables, version_path


@pytest.fixture
def root(spark):
    return scratch_path(spark, f"test-{uuid.uuid4().hex}")


def _rows(df):
    """Rows as texts, in which one NaN equals another."""
    return sorted(repr(tuple(row)) for row in df.collect())


def test_tables_change_together_or_not_at_all(spark, root):
    small, large = spark.range(3), spark.range(5)
    replace_tables(spark, root, {"a": small, "b": small})
    failing = large.select(F.when(F.col("id") > 3, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        replace_tables(spark, root, {"a": large, "b": failing})
    assert {n: df.count() for n, df in read_current(spark, root, ["a", "b"]).items()} == {"a": 3, "b": 3}
    current = read_current(spark, root, ["a"])["a"]
    replace_tables(spark, root, {"a": current.union(large)})  # made from the table that it replaces
    assert {n: df.count() for n, df in read_current(spark, root, ["a", "b"]).items()} == {"a": 8, "b": 3}
    purge_old_versions(spark, root, ["a", "b"])
    assert spark.read.parquet(version_path(root, "a", 1)).count() == 0
    assert {n: df.count() for n, df in read_current(spark, root, ["a", "b"]).items()} == {"a": 8, "b": 3}


@pytest.fixture(scope="module")
def stored_star(spark, data_root):
    path = scratch_path(spark, f"test-star-{uuid.uuid4().hex}")
    W.store_star(spark, f"{data_root}/odd", path)
    return path


def test_star_survives_a_stop_and_a_repeat(spark, data_root, stored_star, monkeypatch):
    feed = events(spark, f"{data_root}/odd")
    before = {name: _rows(df) for name, df in read_current(spark, stored_star, STAR_TABLES).items()}

    def stop(spark, root, tables):
        """Write the dimensions and end before the fact is written."""
        broken = tables["fact_user_activity"].withColumn("age", F.raise_error(F.lit("stopped")).cast("int"))
        replace_tables(spark, root, tables | {"fact_user_activity": broken})

    with monkeypatch.context() as patched:
        patched.setattr(W, "replace_tables", stop)
        with pytest.raises(Exception, match="stopped"):
            W.apply_changes(spark, stored_star, feed)
    assert {name: _rows(df) for name, df in read_current(spark, stored_star, STAR_TABLES).items()} == before

    W.apply_changes(spark, stored_star, feed)
    once = {name: _rows(df) for name, df in read_current(spark, stored_star, STAR_TABLES).items()}
    W.apply_changes(spark, stored_star, feed)
    assert {name: _rows(df) for name, df in read_current(spark, stored_star, STAR_TABLES).items()} == once
    assert once["fact_user_activity"] != before["fact_user_activity"]
    assert once["dim_country"] == before["dim_country"]
    for name in STAR_TABLES[1:4]:
        assert set(before[name]) <= set(once[name])

    current = H.apply_winners(clean_rows(spark, f"{data_root}/odd"), H.winning_events(feed)).select("user_id")
    fact = read_current(spark, stored_star, STAR_TABLES)["fact_user_activity"]
    assert _rows(fact.select("user_id")) == _rows(current)
    assert fact.select("fact_tk").distinct().count() == fact.count()


def test_finer_levels_add_up(spark, stored_star):
    star = read_current(spark, stored_star, STAR_TABLES)
    fact = star["fact_user_activity"]
    assert W.summarise_activity(spark, stored_star).where("time_level = 'all' AND place_level = 'all' AND plan_level = 'all'").first().user_count == fact.count()

    # A sum with NaN is NaN at every level, and one of NULLs alone is NULL: compare the facts with values.
    known = fact.where("NOT isnan(listening_hours) AND listening_hours IS NOT NULL AND suggestion_rating IS NOT NULL")
    cube = W.activity_summary(star | {"fact_user_activity": known}).toPandas()
    sums = ["user_count", "total_rating", "conversion_count", "total_hours"]
    levels = {"time_level": ["all", "year", "quarter", "month"], "place_level": ["all", "continent", "country"], "plan_level": ["all", "type"]}
    assert cube.groupby(list(levels)).ngroups == 24
    shared = {"time_level": ["year", "quarter"], "place_level": ["continent"], "plan_level": []}
    for level, names in levels.items():
        for depth, (coarse, fine) in enumerate(zip(names, names[1:])):
            keys = [c for c in levels if c != level] + shared[level][:depth]
            a, b = (cube[cube[level] == x].groupby(keys, dropna=False)[sums].sum() for x in (coarse, fine))
            assert len(a) == len(b) and np.allclose(a.astype(float), b.astype(float))


def test_summary_of_an_empty_fact(spark, stored_star):
    star = read_current(spark, stored_star, STAR_TABLES)
    assert W.activity_summary(star | {"fact_user_activity": star["fact_user_activity"].limit(0)}).count() == 0


def test_country_versions(spark, root):
    """Unchanged members keep their version, changed and returning ones get the next, missing ones end."""
    at = [datetime.datetime(2024 + i, 1, 1) for i in range(4)]
    snapshots = [
        [(1, "Chad"), (2, " france"), (3, "Peru")],
        [(1, "Chad"), (2, "FRANCE "), (3, "Peru New"), (4, "Aruba")],
        [(2, "France"), (3, "Peru New"), (4, "Cuba")],
        [(1, "Chad"), (2, "France"), (3, "Peru New"), (4, "Cuba")],
    ]
    for when, rows in zip([*at, at[-1]], [*snapshots, snapshots[-1]]):
        W.refresh_countries(spark, root, spark.createDataFrame(rows, "id long, name string"), when)
    got = read_current(spark, root, ["dim_country"])["dim_country"].orderBy("country_tk").collect()
    assert [(r.country_tk, r.version, r.date_from, r.date_to, r.country_id, r.name) for r in got] == [
        (1, 1, at[0], at[2], 1, "Chad"),
        (2, 1, at[0], None, 2, "France"),
        (3, 1, at[0], at[1], 3, "Peru"),
        (4, 1, at[1], at[2], 4, "Aruba"),
        (5, 2, at[1], None, 3, "Peru New"),
        (6, 2, at[2], None, 4, "Cuba"),
        (7, 2, at[3], None, 1, "Chad"),
    ]
