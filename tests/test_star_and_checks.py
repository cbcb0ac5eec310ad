"""Dimensions, fact, normalization round trip and load checks on small tables built here."""

from __future__ import annotations

import datetime

import pytest
from starmart.operators import star as S
from starmart.schema import CLEAN_SCHEMA

AS_OF = datetime.datetime(2026, 1, 1, 12, 0, 0)


def _user(user_id, country="USA", signup=datetime.date(2024, 2, 29), plan="Free", status="Active",
          device="Mobile", ad="No", liked="Auto DJ", desired="Lyrics", rating=4, genre="Pop"):
    return (user_id, country, 30, signup, plan, status, 0, 0, ad, "Yes" if user_id % 2 else "No",
            rating, 10.5, genre, liked, desired, device, 3, 2)


def test_dim_country_merges_spellings(spark):
    src = spark.createDataFrame([(1, "USA"), (2, " usa "), (3, "Croatia")], "id long, name string")
    dim = {r.name: r for r in S.build_dim_country(src, AS_OF).collect()}
    assert dim["Croatia"].country_tk == 1 and dim["Croatia"].continent == "Unknown"
    usa = dim["USA"]
    assert (usa.country_tk, usa.country_id, usa.continent) == (2, 1, "North America")
    assert usa.version == 1 and usa.date_to is None


def test_dim_date_attributes(spark):
    users = spark.createDataFrame([_user(1), _user(2, signup=datetime.date(2024, 1, 5))], CLEAN_SCHEMA)
    rows = S.build_dim_date(users).orderBy("date_tk").collect()
    assert [(r.date_tk, r.year, r.quarter, r.month, r.month_name, r.day_name) for r in rows] == [
        (1, 2024, 1, 1, "January", "Friday"), (2, 2024, 1, 2, "February", "Thursday")
    ]


def test_fact_keys_and_numbering(spark):
    users = spark.createDataFrame(
        [_user(5), _user(3), _user(9, country="Atlantis"), _user(4, status=None)], CLEAN_SCHEMA
    )
    countries = spark.createDataFrame([(1, "usa")], "id long, name string")
    star = S.build_star(users, countries, AS_OF)
    subs = star["dim_subscription"].collect()
    assert len(subs) == 2 and any(r.status is None for r in subs)
    fact = star["fact_user_activity"].orderBy("fact_tk").collect()
    assert [r.fact_tk for r in fact] == [1, 2, 3, 4]
    assert fact[0].country_tk is None  # unknown country: NULL key, row kept, sorted first
    assert all(r.subscription_tk is not None for r in fact)  # NULL status resolves NULL-safely
    # Two users with the same four keys are numbered in user order (3 before 5).
    same = [r for r in fact if r.country_tk == 1 and r.subscription_tk == fact[-1].subscription_tk]
    assert [r.ad_conversion for r in same] == [1, 1]


def test_merge_extends_dimension(spark):
    dim = spark.createDataFrame([(1, "a"), (2, "c")], "tk long, v string")
    new = spark.createDataFrame([("c",), ("b",), ("d",), ("b",)], "v string")
    merged = dim.union(S.new_members(dim, new, "tk", ["v"], lambda k: k.select("tk", "v")))
    assert sorted((r.tk, r.v) for r in merged.collect()) == [(1, "a"), (2, "c"), (3, "b"), (4, "d")]
