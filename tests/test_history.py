"""Change-feed rules on small made-up feeds: latest wins, deletes, history and transitions."""

from __future__ import annotations

import datetime
import random

from starmart.operators import history as H
from starmart.operators import keys as K
from starmart.schema import CLEAN_SCHEMA, PROFILE_COLUMNS, UPDATES_SCHEMA


def _ts(day, hour=0):
    return datetime.datetime(2026, 9, day, hour)


def _event(update_id, user_id, op, changed, status="Active", device="Mobile"):
    values = {c: None for c in PROFILE_COLUMNS}
    if op.lower() == "upsert":
        values.update(country="USA", age=30, signup_date="2024-02-29", subscription_type="Free",
                      subscription_status=status, primary_device=device)
    return (update_id, user_id, op, changed, changed + datetime.timedelta(minutes=5),
            *[values[c] for c in PROFILE_COLUMNS])


def _base(spark):
    row = (1, "USA", 30, datetime.date(2024, 2, 29), "Free", "Active", 0, 0, "No", "No", 4, 10.5,
           "Pop", "Auto DJ", "Lyrics", "Mobile", 3, 2)
    return spark.createDataFrame([row, (2,) + row[1:]], CLEAN_SCHEMA)


def test_latest_change_wins_and_deletes_remove(spark):
    feed = spark.createDataFrame(
        [
            _event(10, 1, "upsert", _ts(2), status="Paused"),
            _event(11, 1, "UPSERT", _ts(3), status="Inactive"),
            _event(11, 1, "UPSERT", _ts(3), status="Inactive"),   # redelivery
            _event(12, 2, "Delete", _ts(4)),
            _event(13, 3, "upsert", _ts(4), status="Active"),     # new user
            _event(14, 3, "upsert", _ts(4), status="Paused"),     # same time: higher id wins
        ],
        UPDATES_SCHEMA,
    )
    current = H.apply_winners(_base(spark), H.winning_events(H.distinct_events(feed)))
    got = {r.user_id: (r.subscription_status, r.updated_at) for r in current.collect()}
    assert got == {1: ("Inactive", _ts(3)), 3: ("Paused", _ts(4))}
    as_of = H.apply_winners(_base(spark), H.winning_events(H.distinct_events(feed), until=_ts(2)))
    assert {r.user_id: r.subscription_status for r in as_of.collect()} == {1: "Paused", 2: "Active"}


def test_history_versions(spark):
    base = _base(spark).where("user_id = 1").selectExpr(
        "user_id", "subscription_type", "subscription_status", "primary_device", "country",
        "TIMESTAMP_NTZ '2026-07-01 00:00:00' AS exported_at",
    )
    feed = spark.createDataFrame(
        [
            _event(1, 1, "upsert", _ts(2)),                        # same values: nothing new
            _event(2, 1, "upsert", _ts(3), device="Car"),          # version 2
            _event(3, 1, "delete", _ts(4)),                        # closes version 2
            _event(4, 1, "delete", _ts(5)),                        # nothing open
            _event(5, 1, "upsert", _ts(6), device="Car"),          # version 3
            _event(6, 9, "delete", _ts(2)),                        # feed-only user, nothing open
            _event(7, 9, "upsert", _ts(3)),                        # version 1 of user 9
        ],
        UPDATES_SCHEMA,
    )
    hist = H.profile_history(base, H.distinct_events(feed)).orderBy("user_id", "version").collect()
    got = [(r.user_id, r.version, r.valid_from, r.valid_to, r.is_current, r.primary_device) for r in hist]
    assert got == [
        (1, 1, datetime.datetime(2026, 7, 1), _ts(3), False, "Mobile"),
        (1, 2, _ts(3), _ts(4), False, "Car"),
        (1, 3, _ts(6), None, True, "Car"),
        (9, 1, _ts(3), None, True, "Mobile"),
    ]


def test_history_of_users_in_several_partitions(spark):
    """Made-up users, two of them with so many events that these lie in several partitions."""
    rng = random.Random(4)
    devices, rows, want = ["Mobile", "Car", "TV"], [], []
    for user, events in ((1, 3), (2, 900), (3, 5), (4, 700), (5, 2)):
        current, number = None, 0
        for i in range(events):
            at, quiet = _ts(1) + datetime.timedelta(minutes=i), user == 4 and 100 < i < 600
            op = "upsert" if quiet or rng.random() < 0.8 else "delete"
            device = (current or "Mobile") if quiet else rng.choice(devices)
            rows.append(_event(len(rows), user, op, at, device=device))
            if current and (op == "delete" or device != current):
                want[-1] = (*want[-1][:3], at, want[-1][4])
            if op == "upsert" and device != current:
                number += 1
                want.append((user, number, at, None, device))
            current = device if op == "upsert" else None
    feed = spark.createDataFrame(rng.sample(rows, len(rows)), UPDATES_SCHEMA)
    base = _base(spark).where("false").selectExpr(
        "user_id", "subscription_type", "subscription_status", "primary_device", "country", "TIMESTAMP_NTZ '2026-07-01 00:00:00' AS exported_at"
    )
    hist = H.profile_history(base, H.distinct_events(feed)).orderBy("user_id", "version").collect()
    assert [(r.user_id, r.version, r.valid_from, r.valid_to, r.primary_device) for r in hist] == want
    stored = K.store_in_order(feed, "user_id", ["changed_at"], "test-order")
    assert {r.user_id for r in K.spanning_keys(stored, "user_id").collect()} >= {2, 4}


def test_status_transitions(spark):
    feed = spark.createDataFrame(
        [
            _event(1, 1, "upsert", _ts(2), status="Paused"),
            _event(2, 1, "delete", _ts(3)),
            _event(3, 1, "upsert", _ts(4), status="Paused"),
            _event(4, 5, "upsert", _ts(4), status="Active"),
        ],
        UPDATES_SCHEMA,
    )
    base = _base(spark).select("user_id", "subscription_status")
    got = H.status_transitions(base, H.distinct_events(feed), "subscription_status").collect()
    assert {(r.from_status, r.to_status): r.transition_count for r in got} == {
        ("Active", "Paused"): 1, ("Paused", "Paused"): 1
    }
