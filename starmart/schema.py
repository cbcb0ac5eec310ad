"""Column layouts of the user-activity warehouse: the raw export, the change feed and the clean rows."""

from __future__ import annotations

from pyspark.sql import types as T

# The 18 columns of one exported user record, in stored order.
SOURCE_COLUMNS = [
    "user_id",
    "country",
    "age",
    "signup_date",
    "subscription_type",
    "subscription_status",
    "months_inactive",
    "inactive_3_months_flag",
    "ad_interaction",
    "ad_conversion_to_subscription",
    "music_suggestion_rating_1_to_5",
    "avg_listening_hours_per_week",
    "favorite_genre",
    "most_liked_feature",
    "desired_future_feature",
    "primary_device",
    "playlists_created",
    "avg_skips_per_day",
]

# The 17 profile columns a change event carries (all source columns but the user key).
PROFILE_COLUMNS = SOURCE_COLUMNS[1:]

# Raw export: the source columns plus the export time.
RAW_COLUMNS = SOURCE_COLUMNS + ["exported_at"]

# Text columns whose values are categories.
CATEGORICAL_COLUMNS = [
    "country",
    "subscription_type",
    "subscription_status",
    "favorite_genre",
    "most_liked_feature",
    "desired_future_feature",
    "primary_device",
]

# Tracked by the type-2 profile history.
TRACKED_COLUMNS = ["subscription_type", "subscription_status", "primary_device", "country"]

HOURS = "avg_listening_hours_per_week"

_TYPES = {
    "user_id": T.LongType(),
    "country": T.StringType(),
    "age": T.IntegerType(),
    "signup_date": T.StringType(),
    "subscription_type": T.StringType(),
    "subscription_status": T.StringType(),
    "months_inactive": T.IntegerType(),
    "inactive_3_months_flag": T.IntegerType(),
    "ad_interaction": T.StringType(),
    "ad_conversion_to_subscription": T.StringType(),
    "music_suggestion_rating_1_to_5": T.IntegerType(),
    "avg_listening_hours_per_week": T.DoubleType(),
    "favorite_genre": T.StringType(),
    "most_liked_feature": T.StringType(),
    "desired_future_feature": T.StringType(),
    "primary_device": T.StringType(),
    "playlists_created": T.IntegerType(),
    "avg_skips_per_day": T.IntegerType(),
}

RAW_SCHEMA = T.StructType(
    [T.StructField(c, _TYPES[c]) for c in SOURCE_COLUMNS]
    + [T.StructField("exported_at", T.TimestampNTZType())]
)

# Clean user rows: the source columns with signup_date parsed into a date.
CLEAN_SCHEMA = T.StructType(
    [
        T.StructField(c, T.DateType() if c == "signup_date" else _TYPES[c])
        for c in SOURCE_COLUMNS
    ]
)

UPDATES_SCHEMA = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("changed_at", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
    + [T.StructField(c, _TYPES[c]) for c in PROFILE_COLUMNS]
)
