"""Cleaning, parsing, profiling and file round trips on small tables built in the tests."""

from __future__ import annotations

import datetime
import math

import pytest
from pyspark.sql import functions as F

from starmart.functions import canonical_country, continent_of, flag_to_int, parse_day, title_case
from starmart.operators import clean as C
from starmart.operators import profile as P
from starmart.plans import cleaning
from starmart.schema import CLEAN_SCHEMA, RAW_SCHEMA
from starmart.session import run_dir
from starmart.sources.files import read_csv, write_csv


def _raw_row(user_id, exported_at, **overrides):
    row = {
        "user_id": user_id, "country": "USA", "age": 30, "signup_date": "2024-02-29",
        "subscription_type": "Free", "subscription_status": "Active", "months_inactive": 0,
        "inactive_3_months_flag": 0, "ad_interaction": "No", "ad_conversion_to_subscription": "No",
        "music_suggestion_rating_1_to_5": 4, "avg_listening_hours_per_week": 10.5,
        "favorite_genre": "Pop", "most_liked_feature": "Auto DJ", "desired_future_feature": "Lyrics",
        "primary_device": "Mobile", "playlists_created": 3, "avg_skips_per_day": 2,
        "exported_at": exported_at,
    }
    row.update(overrides)
    return tuple(row[f.name] for f in RAW_SCHEMA.fields)


def test_parse_day_forms(spark):
    texts = [
        "2024-02-29", " 2024/02/29 ", "2024-02-29 13:05:09", "2023-02-30", "31.12.2020",
        "unknown", "", None, "2024-2-09", "2024-02-29 24:00:00", "2024-02-29T13:05:09",
    ]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.d for r in df.select(parse_day("s").alias("d")).collect()]
    day = datetime.date(2024, 2, 29)
    assert got == [day, day, day, None, None, None, None, None, None, None, None]


def test_country_canonical_names(spark):
    values = [" usa", "USA", "Usa ", "New  Zealand", "Türkiye", "south korea", "côte d’ivoire"]
    df = spark.createDataFrame([(v,) for v in values], "c string")
    got = df.select(canonical_country("c").alias("n"), continent_of("c").alias("k")).collect()
    assert [(r.n, r.k) for r in got] == [
        ("USA", "North America"), ("USA", "North America"), ("USA", "North America"),
        ("New  Zealand", "Unknown"), ("Türkiye", "Unknown"), ("South Korea", "Asia"),
        ("Côte D’ivoire", "Unknown"),
    ]
    assert df.select(title_case(F.lit("  new zealand ")).alias("t")).first().t == "New Zealand"


def test_flag_to_int(spark):
    df = spark.createDataFrame([("Yes",), ("yes",), ("No",), (None,)], "f string")
    assert [r.v for r in df.select(flag_to_int("f").alias("v")).collect()] == [1, 0, 0, 0]


def test_normalize_column_names(spark):
    df = spark.createDataFrame([(1, 2)], "`Signup Date` int, AGE int")
    assert C.normalize_column_names(df).columns == ["signup_date", "age"]
    clash = spark.createDataFrame([(1, 2)], "`A b` int, a_b int")
    with pytest.raises(ValueError, match="'A b' and 'a_b'"):
        C.normalize_column_names(clash)


def test_clean_users_rules(spark):
    t1, t2 = datetime.datetime(2026, 7, 1, 8), datetime.datetime(2026, 7, 5, 9)
    rows = [
        _raw_row(1, t1), _raw_row(1, t1),                      # exact repeat
        _raw_row(1, t2, subscription_status="Paused"),         # later re-export wins
        _raw_row(2, t1, signup_date="2024/02/29"),
        _raw_row(2, t1, signup_date="2024-02-29"),             # same row once parsed
        _raw_row(3, t1, age=None),                              # incomplete
        _raw_row(4, t1, avg_listening_hours_per_week=float("nan")),
        _raw_row(5, t2, primary_device="Car"),
        _raw_row(5, t2, primary_device="Tablet"),               # conflict at the latest time
        _raw_row(6, t1, signup_date="2023-02-30"),              # invalid day
        _raw_row(7, t1, country=""),                            # the empty string is a value
    ]
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    clean, conflicts = C.clean_users(raw, with_conflicts=True)
    got = {r.user_id: r for r in clean.collect()}
    assert set(got) == {1, 2, 7}
    assert got[1].subscription_status == "Paused"
    assert got[2].signup_date == datetime.date(2024, 2, 29)
    assert got[7].country == ""
    assert [r.user_id for r in conflicts.collect()] == [5]
    assert clean.schema == CLEAN_SCHEMA


def test_latest_per_key_tie_rule(spark):
    t = datetime.datetime(2026, 7, 1)
    rows = [
        _raw_row(1, t, country="b"), _raw_row(1, t, country=None), _raw_row(1, t, country="a"),
        _raw_row(2, t, avg_listening_hours_per_week=float("nan")),
        _raw_row(2, t, avg_listening_hours_per_week=99.0),
    ]
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    ties = [f.name for f in RAW_SCHEMA.fields if f.name not in ("user_id", "exported_at")]
    got = {r.user_id: r for r in C.latest_per_key(raw, "user_id", "exported_at", ties).collect()}
    assert got[1].country is None  # NULL sorts first
    assert got[2].avg_listening_hours_per_week == 99.0  # NaN sorts above every number


def test_quarantine_reasons(spark):
    t = datetime.datetime(2026, 7, 1)
    rows = [
        _raw_row(1, t, age=None, signup_date="junk"), _raw_row(2, t, signup_date="junk"),
        _raw_row(3, t, age=130), _raw_row(4, t, inactive_3_months_flag=2), _raw_row(5, t),
    ]
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    got = {r.user_id: r.reason for r in raw.select("user_id", C.quarantine_reason(raw).alias("reason")).collect()}
    assert got == {1: "missing_value", 2: "bad_date", 3: "out_of_range", 4: "out_of_range", 5: None}


def test_profile_counts(spark):
    df = spark.createDataFrame(
        [("a", 1.0), ("a", 1.0), ("b", float("nan")), (None, None), ("a", 1.0)], "c string, x double"
    )
    assert P.duplicate_count(df).first().duplicate_count == 2
    distinct = {r.column_name: r.distinct_count for r in P.distinct_values(df, ["c", "x", "zz"]).collect()}
    assert distinct == {"c": 3, "x": 3}
    freq = {(r.column_name, r.value): r.frequency for r in P.value_counts(df, ["c"]).collect()}
    assert freq == {("c", "a"): 3, ("c", "b"): 1}
    nulls = {r.column_name: r.missing_count for r in P.null_counts(df).collect()}
    assert nulls == {"c": 1, "x": 2}
    prof = {r.column_name: r for r in P.profile_columns(df).collect()}
    assert (prof["x"].null_count, prof["x"].distinct_count, prof["x"].row_count) == (2, 3, 5)
    assert P.shape(df).first().asDict() == {"row_count": 5, "column_count": 2}


def test_csv_round_trip_keeps_text(spark):
    # Made-up values with separators, quotes, outer spaces, tabs, line breaks and non-ASCII.
    texts = ['x "y", z', "  padded  ", "tab\there", "line\nbreak", "", "Türkiye", "é" * 3000]
    df = spark.createDataFrame([(i, t, 1.5 + i) for i, t in enumerate(texts)], "id int, s string, v double")
    path = f"{run_dir(spark, 'test-csv')}/out"
    write_csv(df, path)
    back = read_csv(spark, path, "id int, s string, v double")
    assert sorted(back.collect()) == sorted(df.collect())


def test_csv_na_values(spark):
    path = f"{run_dir(spark, 'test-csv-na')}/in.csv"
    with open(path.replace("file:", ""), "w") as fh:
        fh.write('a,b\nNA,1\nNone,2\n"",3\n')
    plain = read_csv(spark, path, "a string, b int").orderBy("b").collect()
    assert [r.a for r in plain] == ["NA", "None", ""]
    marked = read_csv(spark, path, "a string, b int", na_values=["NA", "None"]).orderBy("b").collect()
    assert [r.a for r in marked] == [None, None, ""]


def test_nan_is_missing_not_value(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,)], "x double")
    assert C.drop_incomplete(df).count() == 1
    assert math.isnan(df.where(F.isnan("x")).first().x)


def test_rows_are_counted_by_digests(spark, tmp_path):
    odd = [(None, "a", 0.0), ("a", None, 0.0), ("a", None, -0.0), ("a", "", math.nan), ("a", "", math.nan), ("", "a", 0.0)]
    copies = P.duplicate_count(spark.createDataFrame(odd, "x string, y string, z double"))
    assert copies.first().duplicate_count == 2
    assert "hashpartitioning(x" not in copies._jdf.queryExecution().executedPlan().toString()
    day = [datetime.datetime(2024, 1, d) for d in (1, 2)]
    rows = [_raw_row(1, day[0]), _raw_row(1, day[1]), _raw_row(1, day[1]), _raw_row(2, day[0]), _raw_row(2, day[0], age=31)]
    spark.createDataFrame([*rows, _raw_row(3, day[0], age=None)], RAW_SCHEMA).write.parquet(f"{tmp_path}/user_behaviour_raw.parquet")
    conflicts = cleaning.duplicate_user_conflicts(spark, str(tmp_path))
    assert {tuple(r) for r in conflicts.collect()} == {(1, 3, 2, False), (2, 2, 2, True)}
    steps = cleaning.cleaning_step_counts(spark, str(tmp_path))
    assert [r.row_count for r in steps.orderBy("step_no").collect()] == [6, 5, 4, 3, 1, 1, 0]
    for df in (conflicts, steps):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert not [x for x in plan.splitlines() if "hashpartitioning" in x and "primary_device" in x]
