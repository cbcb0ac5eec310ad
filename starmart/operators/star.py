"""Star schema builders: versioned dimensions, the activity fact and incremental merges.

Dimension members are distinct values or combinations, keyed 1..n in code-point order of their
natural key by ``assign_keys`` (distributed, gap-free). Dimensions are read back from the
checkpoint folder after numbering, so the planner knows their real size and broadcasts them into
the fact joins when they are small; otherwise it falls back to a shuffle join.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import (
    canonical_country,
    continent_of,
    date_names,
    date_parts,
    flag_to_int,
    fold,
    strip_ws,
    version_columns,
)
from starmart.operators.keys import assign_keys, lookup_key, number_rows
from starmart.session import materialize

DIM_COUNTRY_COLUMNS = [
    "country_tk", "version", "date_from", "date_to", "country_id", "name", "continent",
]
DIM_DATE_COLUMNS = ["date_tk", "full_date", "year", "quarter", "month", "month_name", "day_name"]
DIM_SUBSCRIPTION_COLUMNS = [
    "subscription_tk", "subscription_id", "type_name", "status", "version", "date_from", "date_to",
]
DIM_ENGAGEMENT_COLUMNS = [
    "engagement_tk", "device_name", "ad_interaction", "most_liked_feature",
    "version", "date_from", "date_to",
]
FACT_COLUMNS = [
    "fact_tk", "country_tk", "date_tk", "subscription_tk", "engagement_tk", "age",
    "listening_hours", "playlists_created", "skips_per_day", "suggestion_rating",
    "months_inactive", "ad_conversion",
]
FACT_KEYS = ["country_tk", "date_tk", "subscription_tk", "engagement_tk"]

# Natural keys of the dimensions built from user rows: dimension column <- user column.
SUBSCRIPTION_MEMBER = {"type_name": "subscription_type", "status": "subscription_status"}
ENGAGEMENT_MEMBER = {
    "device_name": "primary_device",
    "ad_interaction": "ad_interaction",
    "most_liked_feature": "most_liked_feature",
}


def run_as_of() -> datetime.datetime:
    """The as-of time of a run: its start, to the second."""
    return datetime.datetime.now().replace(microsecond=0)


def country_members(country_source: DataFrame) -> DataFrame:
    """One member per folded country name: lowest id, canonical name, continent."""
    src = country_source.select(F.col("id").cast("long").alias("id"), F.col("name"))
    groups = src.groupBy(fold("name").alias("_fold")).agg(
        F.min(F.struct(F.col("id"), strip_ws("name").alias("_trim"))).alias("_m")
    )
    return groups.select(
        F.col("_m.id").alias("country_id"),
        canonical_country(F.col("_m._trim")).alias("name"),
        continent_of(F.col("_m._trim")).alias("continent"),
    )


def build_dim_country(country_source: DataFrame, as_of: datetime.datetime) -> DataFrame:
    """Versioned country dimension from the operational country table.

    Names that differ only by case or outer spaces merge into one member with the lowest id.
    The name is the continent seed's spelling when the seed has it, else the title-cased name;
    the continent comes from the seed, else 'Unknown'. Keys follow the name's code-point order.
    """
    keyed = assign_keys(country_members(country_source), ["name"], "country_tk")
    return keyed.withColumns(version_columns(as_of)).select(*DIM_COUNTRY_COLUMNS)


def refresh_country_versions(dim: DataFrame, country_source: DataFrame, at: datetime.datetime) -> DataFrame:
    """All versions of the country dimension after a newer snapshot of the country table.

    Members are compared by their id. One whose name and continent are as in its open version stays as
    it is; otherwise that version ends at ``at`` and the next one begins. Members that the snapshot lacks
    are closed; new and returning ones begin a version. Keys continue after the last, in order of name, so
    stored facts keep pointing to the version they were loaded with.
    """
    members = materialize(country_members(country_source), "country-members")
    now = F.lit(at).cast("timestamp")
    is_open = F.col("date_to").isNull()
    seen = members.select("country_id", F.struct("name", "continent").alias("_seen"))
    changed = ~F.col("_seen").eqNullSafe(F.struct("name", "continent"))
    stored = dim.join(seen, "country_id", "left").withColumn("date_to", F.when(is_open & changed, now).otherwise(F.col("date_to")))

    unchanged = dim.where(is_open).select("country_id", "name", "continent")
    last = dim.groupBy("country_id").agg(F.max("version").alias("_last"))
    new = members.join(unchanged, ["country_id", "name", "continent"], "left_anti").join(last, "country_id", "left")
    keyed = number_rows(new, ["name", "country_id"], "country_tk", start=_max_key(dim, "country_tk") + 1, label="country-versions")
    begun = keyed.withColumns({
        "version": (F.coalesce("_last", F.lit(0)) + 1).cast("int"), "date_from": now, "date_to": F.lit(None).cast("timestamp"),
    })
    return stored.select(*DIM_COUNTRY_COLUMNS).unionByName(begun.select(*DIM_COUNTRY_COLUMNS))


def build_dim_date(users: DataFrame, date_col: str = "signup_date") -> DataFrame:
    """Date dimension of the observed (non-NULL) days, keyed in date order."""
    days = users.select(F.col(date_col).alias("full_date")).where(
        F.col("full_date").isNotNull()
    ).distinct()
    keyed = assign_keys(days, ["full_date"], "date_tk")
    return keyed.select(
        F.col("date_tk").cast("int"),
        "full_date",
        *[v.alias(k) for k, v in date_parts("full_date").items()],
        *[v.alias(k) for k, v in date_names("full_date").items()],
    )


def _members(users: DataFrame, natural: dict[str, str]) -> DataFrame:
    return users.select(*[F.col(src).alias(dst) for dst, src in natural.items()]).distinct()


def build_dim_subscription(users: DataFrame, as_of: datetime.datetime) -> DataFrame:
    """Versioned dimension of observed (plan, status) pairs, compared exactly."""
    keyed = assign_keys(
        _members(users, SUBSCRIPTION_MEMBER), list(SUBSCRIPTION_MEMBER), "subscription_tk"
    )
    return keyed.withColumns(
        {"subscription_id": F.col("subscription_tk").cast("int"), **version_columns(as_of)}
    ).select(*DIM_SUBSCRIPTION_COLUMNS)


def build_dim_engagement(users: DataFrame, as_of: datetime.datetime) -> DataFrame:
    """Versioned junk dimension of observed (device, ad interaction, liked feature) triples."""
    keyed = assign_keys(
        _members(users, ENGAGEMENT_MEMBER), list(ENGAGEMENT_MEMBER), "engagement_tk"
    )
    return keyed.withColumns(version_columns(as_of)).select(*DIM_ENGAGEMENT_COLUMNS)


def resolve_fact_keys(
    users: DataFrame,
    dim_country: DataFrame | None,
    dim_date: DataFrame | None,
    dim_subscription: DataFrame | None,
    dim_engagement: DataFrame | None,
) -> DataFrame:
    """User rows with their four dimension keys and the seven typed measures (no fact_tk yet).

    country_tk matches names folded on both sides (NULL when the country is unknown);
    date_tk matches the signup day; subscription and engagement keys match exactly and
    NULL-safely. Every input row gives one output row. A dimension passed as None is not looked
    up (its key is NULL), for reports that read only some of the keys.
    """
    keyed = users
    lookups = [
        (dim_country, {"country": "name"}, "country_tk", fold),
        (dim_date, {"signup_date": "full_date"}, "date_tk", None),
        (dim_subscription, {v: k for k, v in SUBSCRIPTION_MEMBER.items()}, "subscription_tk", None),
        (dim_engagement, {v: k for k, v in ENGAGEMENT_MEMBER.items()}, "engagement_tk", None),
    ]
    for dim, on, key, norm in lookups:
        if dim is None:
            keyed = keyed.withColumn(key, F.lit(None).cast("long"))
        else:
            keyed = lookup_key(keyed, dim, on, key, normalize=norm)
    return keyed.select(
        "user_id",
        F.col("country_tk").cast("long"),
        F.col("date_tk").cast("int"),
        F.col("subscription_tk").cast("long"),
        F.col("engagement_tk").cast("long"),
        F.col("age").cast("int"),
        F.col("avg_listening_hours_per_week").cast("double").alias("listening_hours"),
        F.col("playlists_created").cast("int"),
        F.col("avg_skips_per_day").cast("int").alias("skips_per_day"),
        F.col("music_suggestion_rating_1_to_5").cast("int").alias("suggestion_rating"),
        F.col("months_inactive").cast("int"),
        flag_to_int("ad_conversion_to_subscription").alias("ad_conversion"),
    )


def number_fact(rows: DataFrame, *, start: int = 1, keep_user: bool = False) -> DataFrame:
    """Add fact_tk = start.. in order of the four keys (NULL first) and then user_id."""
    numbered = number_rows(rows, [*FACT_KEYS, "user_id"], "fact_tk", start=start, label="fact")
    cols = FACT_COLUMNS + (["user_id"] if keep_user else [])
    return numbered.select(*cols)


def build_fact_user_activity(
    users: DataFrame,
    dim_country: DataFrame,
    dim_date: DataFrame,
    dim_subscription: DataFrame,
    dim_engagement: DataFrame,
    *,
    keep_user: bool = False,
) -> DataFrame:
    """The activity fact: one row per user, four keys, seven measures, gap-free fact_tk."""
    rows = resolve_fact_keys(users, dim_country, dim_date, dim_subscription, dim_engagement)
    return number_fact(rows, keep_user=keep_user)


def build_star(
    users: DataFrame, country_source: DataFrame, as_of: datetime.datetime, *, keep_user: bool = False
) -> dict[str, DataFrame]:
    """All five star tables from clean user rows and the country table, dimensions first.

    Dimensions are written once to the checkpoint folder before the fact is built, so the
    planner sees their stored size and broadcasts them into the fact's key lookups (the fact is
    never shuffled for them) as long as they are under the broadcast threshold. With ``keep_user``
    the fact also holds user_id, which later merges need.
    """
    dims = {
        "dim_country": build_dim_country(country_source, as_of),
        "dim_date": build_dim_date(users),
        "dim_subscription": build_dim_subscription(users, as_of),
        "dim_engagement": build_dim_engagement(users, as_of),
    }
    dims = {name: materialize(dim, name) for name, dim in dims.items()}
    fact = build_fact_user_activity(
        users,
        dims["dim_country"],
        dims["dim_date"],
        dims["dim_subscription"],
        dims["dim_engagement"],
        keep_user=keep_user,
    )
    return {**dims, "fact_user_activity": fact}


def _max_key(df: DataFrame, key: str) -> int:
    return int(df.agg(F.max(key)).first()[0] or 0)


def new_members(
    dim: DataFrame,
    candidates: DataFrame,
    key: str,
    natural: list[str],
    finish,
) -> DataFrame:
    """Members that ``dim`` lacks, keyed max+1, max+2, ... in natural order.

    ``candidates`` holds the natural-key columns of the incoming members; ``finish`` turns keyed
    new members into full dimension rows with the dimension's columns.
    """
    cond = [candidates[c].eqNullSafe(dim[c]) for c in natural]
    new = candidates.distinct().join(dim.select(*natural), on=cond, how="left_anti")
    start = _max_key(dim, key) + 1
    keyed = number_rows(new, natural, key, start=start, label=f"extend-{key}")
    return finish(keyed)
