"""Gap-free numbering, exact seeded splits and key lookups on small tables built here."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starmart.operators.keys import encode_foreign_key, lookup_key, number_rows
from starmart.operators.sample import split_complement, split_exact
from starmart.functions import fold


def _rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


@pytest.mark.parametrize("force_range", [False, True])
def test_number_rows_is_gap_free_and_ordered(spark, force_range):
    # Skewed leading key: one value holds a third of the rows; NULLs sort first.
    data = [(None if i % 11 == 0 else (0 if i % 3 == 0 else i % 7), 1000 - i) for i in range(600)]
    df = spark.createDataFrame(data, "k int, uid long")
    kwargs = {"partitions": 5} if force_range else {}
    numbered = number_rows(df, ["k", "uid"], "n", **kwargs)
    expected = df.withColumn("n", F.row_number().over(Window.orderBy("k", "uid")).cast("long"))
    assert _rows(numbered, "k", "uid", "n") == _rows(expected, "k", "uid", "n")


def test_number_rows_start_and_groups(spark):
    df = spark.createDataFrame(
        [("a", "x"), ("a", "y"), ("b", "x"), ("a", "z"), ("b", "w")], "g string, v string"
    )
    for kwargs in ({}, {"partitions": 3}):
        out = number_rows(df, ["v"], "id", group_by=["g"], start=10, **kwargs)
        assert _rows(out, "g", "v", "id") == [
            ("a", "x", 10), ("a", "y", 11), ("a", "z", 12), ("b", "w", 10), ("b", "x", 11)
        ]


def test_numbered_rows_are_not_shuffled_for_their_offsets(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as if the table were large
    try:
        numbered = number_rows(spark.range(50).withColumnRenamed("id", "k"), ["k"], "n", partitions=3)
        assert "SortMergeJoin" not in numbered._jdf.queryExecution().executedPlan().toString()
        assert [tuple(r) for r in numbered.orderBy("k").collect()] == [(i, i + 1) for i in range(50)]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_number_rows_total(spark):
    df = spark.range(37).withColumnRenamed("id", "k")
    for kwargs in ({}, {"partitions": 4}):
        out, total = number_rows(df, ["k"], "n", return_total=True, **kwargs)
        assert total == 37
        assert sorted(r.n for r in out.collect()) == list(range(1, 38))


@pytest.mark.parametrize("n,k", [(7, 1), (8, 2), (12, 2), (13, 3)])
def test_split_is_exact_disjoint_and_complete(spark, n, k):
    df = spark.range(1, n + 1).withColumnRenamed("id", "user_id")
    labelled = split_exact(df, "user_id", fraction=0.2, seed=1)
    rows = labelled.collect()
    held = {r.user_id for r in rows if r.split == "holdout"}
    rest = {r.user_id for r in rows if r.split == "main"}
    assert len(held) == k and not held & rest and held | rest == set(range(1, n + 1))
    again = split_exact(df.repartition(5).orderBy(F.rand(3)), "user_id", fraction=0.2, seed=1)
    assert {r.user_id for r in again.collect() if r.split == "holdout"} == held
    sample = labelled.where("split = 'holdout'").drop("split")
    assert {r.user_id for r in split_complement(df, sample, "user_id").collect()} == rest


def test_split_follows_hash_order(spark):
    import hashlib

    ids = list(range(1000, 1100))
    df = spark.createDataFrame([(i,) for i in ids], "user_id long")
    held = {r.user_id for r in split_exact(df, "user_id").where("split = 'holdout'").collect()}
    ranked = sorted(ids, key=lambda i: (hashlib.md5(f"1:{i}".encode()).hexdigest(), i))
    assert held == set(ranked[:20])


def test_lookup_key_folded_and_null_safe(spark):
    users = spark.createDataFrame(
        [(1, " usa", "Free", None), (2, "Atlantis", "Free", "Active")],
        "user_id long, country string, plan string, status string",
    )
    dim = spark.createDataFrame([(7, "USA")], "country_tk long, name string")
    out = lookup_key(users, dim, {"country": "name"}, "country_tk", normalize=fold)
    assert _rows(out, "user_id", "country_tk") == [(1, 7), (2, None)]
    subs = spark.createDataFrame([(3, "Free", None)], "sub_tk long, type_name string, st string")
    out = lookup_key(users, subs, {"plan": "type_name", "status": "st"}, "sub_tk")
    assert _rows(out, "user_id", "sub_tk") == [(1, 3), (2, None)]


def test_encode_foreign_key_fails_naming_value(spark):
    rows = spark.createDataFrame([(1, "Rock"), (2, "Polka")], "user_id long, genre string")
    lookup = spark.createDataFrame([(1, "Rock")], "id int, name string")
    with pytest.raises(Exception, match="genre value: Polka"):
        encode_foreign_key(rows, "genre", lookup, "genre_id").collect()


@pytest.mark.parametrize("partitions", [None, 4])
def test_number_within_matches_window_under_skew(spark, partitions):
    from starmart.operators.keys import number_within, with_previous

    # One key holds a third of the rows; the others are small.
    data = [(0 if i % 3 == 0 else i % 17, i * 7 % 101, i) for i in range(900)]
    df = spark.createDataFrame(data, "k long, t long, u long")
    numbered = number_within(df, "k", ["t", "u"], "rn", partitions=partitions)
    expected = df.withColumn(
        "rn", F.row_number().over(Window.partitionBy("k").orderBy("t", "u")).cast("long")
    )
    assert _rows(numbered, "k", "t", "u", "rn") == _rows(expected, "k", "t", "u", "rn")
    prev = with_previous(numbered, "k", "rn", ["u"])
    lagged = expected.withColumn("_prev_u", F.lag("u").over(Window.partitionBy("k").orderBy("t", "u")))
    assert _rows(prev, "k", "rn", "_prev_u") == _rows(lagged, "k", "rn", "_prev_u")


def test_exported_columns_are_read_as_stored(spark, tmp_path):
    """Headers as exported, another order and a further column show in the profiles."""
    from starmart.plans import cleaning

    raw = spark.createDataFrame([(1, "2024-01-01", "x"), (2, None, "x")], "`User Id` long, `Signup Date` string, extra string")
    raw.write.parquet(f"{tmp_path}/user_behaviour_raw.parquet")
    assert cleaning.normalize_column_names(spark, str(tmp_path)).columns == ["user_id", "signup_date", "extra"]
    assert tuple(cleaning.profile_shape(spark, str(tmp_path)).first()) == (2, 3)
    names = cleaning.profile_schema(spark, str(tmp_path)).orderBy("position").collect()
    assert [r.column_name for r in names] == ["User Id", "Signup Date", "extra"]
    clash = spark.createDataFrame([(1, 2)], "`User Id` long, user_id long")
    clash.write.parquet(f"{tmp_path}/clash/user_behaviour_raw.parquet")
    with pytest.raises(Exception):
        cleaning.normalize_column_names(spark, f"{tmp_path}/clash")


def test_csv_keeps_texts_that_look_like_the_null_marker(spark, tmp_path):
    from starmart.sources.files import read_csv, write_csv

    rows = [(i, t) for i, t in enumerate([None, "", "\\N", "\\\\N", "N", "\\", "a\\N", " x "])]
    df = spark.createDataFrame(rows, "i int, t string")
    write_csv(df, f"{tmp_path}/csv")
    assert _rows(read_csv(spark, f"{tmp_path}/csv", df.schema), "i", "t") == _rows(df, "i", "t")


def test_stream_keeps_rows_that_differ_by_a_microsecond(spark, tmp_path):
    from starmart.schema import RAW_COLUMNS, RAW_SCHEMA
    from starmart.streaming.export import start_export_dedup

    times = ["2026-07-01 00:00:00.000001", "2026-07-01 00:00:00.000002", "2026-07-01 00:00:00.000002"]
    rows = spark.createDataFrame([(1, t) for t in times], "user_id long, exported_at string")
    kinds = {f.name: f.dataType for f in RAW_SCHEMA.fields}
    given = {c: F.col(c) if c in rows.columns else F.lit(None) for c in RAW_COLUMNS}
    rows.select(*[v.cast(kinds[c]).alias(c) for c, v in given.items()]).write.parquet(f"{tmp_path}/in")
    start_export_dedup(spark, f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/state").awaitTermination()
    assert spark.read.parquet(f"{tmp_path}/out").count() == 2
