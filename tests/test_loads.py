"""Loads from raw CSV files and into a relational database, erasure, and plan movement.

The databases are in-process Derby databases that only this JVM sees. Names, texts and users are made up.
"""

from __future__ import annotations

import datetime
import itertools
import random
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starmart.operators import clean
from starmart.operators.clean import normalized_names
from starmart.operators.history import winning_events
from starmart.plans import changes
from starmart.plans import erasure as E
from starmart.plans import normalized
from starmart.plans import segments as G
from starmart.plans.normalized import split_integrity
from starmart.schema import CLEAN_SCHEMA, SOURCE_COLUMNS, UPDATES_SCHEMA
from starmart.session import materialize, scratch_path
from starmart.sources.files import MISSING_MARKERS, read_csv, read_text_csv, write_csv
from starmart.sources.versions import read_current, version_path
from tests.compare import diff

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def _user(user_id: int, **values):
    row = dict(
        user_id=user_id, country="USA", age=30, signup_date=datetime.date(2024, 2, 29), subscription_type="Free",
        subscription_status="Active", months_inactive=0, inactive_3_months_flag=0, ad_interaction="No",
        ad_conversion_to_subscription="No", music_suggestion_rating_1_to_5=4, avg_listening_hours_per_week=2.5,
        favorite_genre="Jazz", most_liked_feature="Radio", desired_future_feature="Lyrics", primary_device="Phone",
        playlists_created=1, avg_skips_per_day=2,
    )
    return tuple((row | values)[c] for c in SOURCE_COLUMNS)


@pytest.fixture
def files(spark):
    """Main and holdout files, with users that the database can't hold and names that differ little."""
    root = scratch_path(spark, f"test-load-{uuid.uuid4().hex}")
    main = [_user(1), _user(2, country="usa"), _user(3, country="USA "), _user(4, favorite_genre="g" * 51), _user(5, country="é😀" * 50)]
    holdout = [
        _user(6, country="Chad", most_liked_feature="Lyrics"), _user(7, desired_future_feature=""),
        _user(8, avg_listening_hours_per_week=float("inf")), _user(9, ad_interaction="x" * 11), _user(10, country="Aruba"),
    ]
    for name, rows in (("main", main), ("holdout", holdout)):
        write_csv(spark.createDataFrame(rows, CLEAN_SCHEMA), f"{root}/{name}")
    return root, {r[0]: r for r in main + holdout}


def test_raw_csv_arrives_unchanged(spark, tmp_path):
    values = ["a,b", 'say ""hi""', "back\\slash\\", " outer ", "two\nlines", "two\r\nlines", "nUlL", "-", "'", "\t"]
    lines = "".join(f'"{v}",x\n' for v in values) + "".join(f'"{m}",y\n{m},z\n' for m in MISSING_MARKERS)
    (tmp_path / "raw.csv").write_bytes(f'First Name,"Note"\n{lines}'.encode())
    rows = read_text_csv(spark, str(tmp_path), normalized_names)
    assert rows.columns == ["first_name", "note"]
    assert [r.first_name for r in rows.where("note = 'x'").collect()] == [v.replace('""', '"') for v in values]
    missing = rows.where("note <> 'x'")
    assert missing.count() == 2 * len(MISSING_MARKERS) and missing.where("first_name IS NOT NULL").count() == 0


@pytest.mark.parametrize("headers", ["Age,age", "My Age,my_age", "a,a"])
def test_colliding_headers_stop_the_job(spark, tmp_path, headers):
    (tmp_path / "raw.csv").write_text(f"{headers}\n1,2\n")
    with pytest.raises(ValueError, match="normalize to"):
        read_text_csv(spark, str(tmp_path), normalized_names)


def test_single_line_csv_is_split_and_types_are_inferred(spark, tmp_path):
    (tmp_path / "raw.csv").write_text("id,share,day,name\n" + "".join(f"{i},{i / 4},2024-01-0{i % 9 + 1},n{i}\n" for i in range(20_000)))
    size = (tmp_path / "raw.csv").stat().st_size
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", size // 4)
    try:
        df = read_csv(spark, str(tmp_path), multi_line=False)
        assert df.dtypes == [("id", "int"), ("share", "double"), ("day", "date"), ("name", "string")]
        assert df.rdd.getNumPartitions() >= 4 and df.agg(F.sum("id")).first()[0] == sum(range(20_000))
        assert read_csv(spark, str(tmp_path)).rdd.getNumPartitions() == 1
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_erasure_is_complete_and_final(spark, data_root, monkeypatch):
    root = scratch_path(spark, f"test-erase-{uuid.uuid4().hex}")
    E.store_user_tables(spark, f"{data_root}/odd", root)
    before = read_current(spark, root, E.USER_STORES)
    winners = winning_events(before["feed"].withColumn("op", F.lower("op")))
    erased = {r.user_id for r in winners.where("_w.op = 'delete'").collect()}
    rows = lambda df: sorted(repr(tuple(r)) for r in df.collect())
    stays = lambda name: ~F.col("user_id").isin(erased) | (F.lower("op") == "delete" if name == "feed" else F.lit(False))
    want = {name: rows(df.where(stays(name))) for name, df in before.items()}

    with monkeypatch.context() as patched:  # the run stops after the tables changed, before old versions are emptied

        def stop(*args):
            raise RuntimeError("stopped")

        patched.setattr(E, "purge_old_versions", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            E.erase_users(spark, root)
    first = rows(E.erase_users(spark, root))
    assert first and rows(E.erase_users(spark, root)) == first
    assert {name: rows(df) for name, df in read_current(spark, root, E.USER_STORES).items()} == want
    for name in E.USER_STORES:
        assert spark.read.parquet(version_path(root, name, 1)).count() == 0


def test_plan_movement_adds_up(spark, data_root):
    got = G.monthly_plan_movement(spark, f"{data_root}/odd").toPandas()
    flow = got.opening_count + got.joined_count + got.moved_in_count - got.left_count - got.moved_out_count
    assert (flow == got.closing_count).all()
    closing = {(r.month, r.plan): r.closing_count for r in got.itertuples() if r.closing_count}
    opening = {(r.month, r.plan): r.opening_count for r in got.itertuples() if r.opening_count}
    for month, following in zip(G.MONTH_STARTS, G.MONTH_STARTS[1:-1]):
        assert {p: n for (m, p), n in closing.items() if m == month} == {p: n for (m, p), n in opening.items() if m == following}


def test_plan_movement_of_single_users(spark):
    base = spark.createDataFrame([(1, " Free"), (2, "Free"), (3, None), (4, "Duo")], "user_id long, subscription_type string")
    at = lambda day, hour=0: datetime.datetime(2026, 8, day, hour)
    changes = [(1, 1, "UPSERT", at(5), "Duo"), (2, 2, "Delete", at(6), None), (3, 5, "upsert", at(7), "free"),
               (4, 4, "delete", at(8), None), (5, 4, "upsert", at(8), "duo "), (6, 1, "upsert", datetime.datetime(2026, 9, 1), "Free")]
    feed = spark.createDataFrame(
        [(i, u, op, t, t, *[plan if f.name == "subscription_type" else None for f in UPDATES_SCHEMA.fields[5:]]) for i, u, op, t, plan in changes],
        UPDATES_SCHEMA,
    )
    got = G.plan_movement(base, feed.union(feed), [datetime.date(2026, 8, 1), datetime.date(2026, 9, 1)])
    assert {r.plan: tuple(r)[2:] for r in got.collect()} == {
        "free": (2, 1, 1, 0, 1, 1), "duo": (1, 0, 0, 1, 0, 2), None: (1, 0, 0, 0, 0, 1),
    }


def test_rules_keep_exact_limits(spark):
    """Of 20 users one is 5% exactly, and three of five are 60%."""
    rows = [("a", "x")] * 3 + [("a", "y")] * 2 + [("b", "z")] * 14 + [("C ", "w")]
    got = {(tuple(r.antecedent), r.consequent): r.user_count for r in G.association_rules(spark.createDataFrame(rows, "p string, q string"), ["p", "q"]).collect()}
    assert got == {
        (("p=a",), "q=x"): 3, (("q=x",), "p=a"): 3, (("q=y",), "p=a"): 2, (("p=b",), "q=z"): 14, (("q=z",), "p=b"): 14,
        (("p=c",), "q=w"): 1, (("q=w",), "p=c"): 1,
    }
    assert G.association_rules(spark.createDataFrame([], "p string, q string"), ["p", "q"]).count() == 0


def test_frequent_sets_equal_a_count_of_every_set(spark):
    """Also with more frequent items than one number has bits for, and with missing values."""
    rng = random.Random(3)
    columns = ["a", "b", "c", "d"]
    users = [tuple(None if rng.random() < 0.1 else f"{c}={int(20 * rng.random() ** 1.2)}" for c in columns) for _ in range(400)]
    counts = Counter(s for u in users for k in range(1, 5) for s in itertools.combinations([x for x in u if x], k))
    found = G.frequent_sets(spark.createDataFrame(users, ", ".join(f"{c} string" for c in columns)), 400, 1)
    want = {s: n for s, n in counts.items() if n >= 4}
    assert {tuple(held): n for held, n in found.collect()} == {tuple(sorted(s)): n for s, n in want.items()}
    assert sum(len(s) == 1 for s in want) > G.WORD_BITS and max(map(len, want)) > 1


def test_rules_count_each_profile_once(spark, monkeypatch):
    """However many users share a profile, the sets are counted over profiles."""
    written = []
    monkeypatch.setattr(G, "materialize", lambda df, label: written.append((label, df)) or materialize(df, label))
    users = spark.range(3000).selectExpr("concat('v', id % 3) AS p", "concat('w', id % 2) AS q")
    assert G.association_rules(users, ["p", "q"], 5, 50).count() == 6
    assert dict(written)["profiles"].count() == 6


def test_split_check_finds_a_lost_and_a_doubled_user(spark):
    ids = lambda *values: spark.createDataFrame([(v,) for v in values], "user_id long")
    good = split_integrity(ids(*range(10)), ids(*range(2, 10)), ids(0, 1)).first()
    assert tuple(good) == (10, 8, 2, 0, 0, 2)
    bad = split_integrity(ids(*range(10)), ids(*range(3, 10)), ids(0, 1, 9)).first()
    assert (bad.overlap_count, bad.missing_count) == (1, 1)


@pytest.fixture
def passes(monkeypatch):
    """One entry for every time that an export is cleaned."""
    passes, reduce = [], clean.reduce_users
    for module in (clean, changes):
        monkeypatch.setattr(module, "reduce_users", lambda rows: passes.append(rows) or reduce(rows))
    return passes


def test_checked_tables_come_from_one_cleaning_pass(spark, data_root, passes):
    counts = {r.table_name: r.row_count for r in normalized.check_table_counts(spark, f"{data_root}/sf0.001").collect()}
    assert len(passes) == 1 and counts["fact_user_activity"] > counts["users"] > 0


def test_split_check_cleans_the_export_once(spark, data_root, passes):
    row = normalized.check_split_integrity(spark, f"{data_root}/sf0.001").first()
    assert len(passes) == 1 and row.clean_count == row.main_count + row.holdout_count > 0
    assert (row.overlap_count, row.missing_count, row.holdout_count) == (0, 0, row.expected_holdout)


def test_users_are_stored_for_erasure_from_one_cleaning_pass(spark, data_root, passes):
    root = scratch_path(spark, "erasure-pass")
    E.store_user_tables(spark, f"{data_root}/odd", root)
    assert len(passes) == 1 and read_current(spark, root, ["history"])["history"].count() > 0
