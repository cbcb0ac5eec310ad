"""How users move between plans, and which of their attributes go together."""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import fold
from starmart.plans import sql_parts as Q
from starmart.plans.inputs import change_feed, clean_rows
from starmart.session import materialize

# First days of the months that the change feed covers, and of the month after.
MONTH_STARTS = [datetime.date(2026, month, 1) for month in range(8, 13)] + [datetime.date(2027, 1, 1)]


def plan_movement(base: DataFrame, feed: DataFrame, starts: Sequence[datetime.date]) -> DataFrame:
    """Subscribers of each plan gained, lost and moved between consecutive ``starts``.

    ``base`` holds one row per user (user_id, subscription_type), ``feed`` the change events. A user's
    state at a start is the latest event before it, else the base row. All starts are answered by one
    aggregation over the feed (redelivered events can't change a maximum), and users are counted by
    their state at both ends of a month before plans are told apart.
    """
    event = F.struct("changed_at", "update_id", F.lower("op").alias("op"), fold("subscription_type").alias("plan"))
    before = [F.col("changed_at") < F.lit(start.isoformat()).cast("timestamp_ntz") for start in starts]
    winners = feed.groupBy("user_id").agg(*[F.max(F.when(b, event)).alias(f"_w{i}") for i, b in enumerate(before)])
    plans = base.select("user_id", fold("subscription_type").alias("_plan"), F.lit(True).alias("_in_base"))
    joined = plans.join(winners, "user_id", "full_outer")

    def state(i: int):
        won = F.col(f"_w{i}")
        there = F.when(won.isNotNull(), won["op"] == "upsert").otherwise(F.coalesce("_in_base", F.lit(False)))
        plan = F.when(won.isNotNull(), won["plan"]).otherwise(F.col("_plan"))
        return F.struct(there.alias("there"), F.when(there, plan).alias("plan"))

    spans = F.array(*[
        F.struct(F.lit(start).alias("month"), state(i).alias("a"), state(i + 1).alias("b"))
        for i, start in enumerate(starts[:-1])
    ])
    moves = joined.select(F.inline(spans)).where("a.there OR b.there").groupBy("month", "a", "b").agg(F.count(F.lit(1)).alias("n"))

    a, b, n = F.col("a"), F.col("b"), F.col("n")
    stayed = a["there"] & b["there"]
    moved = stayed & ~a["plan"].eqNullSafe(b["plan"])
    zero = F.lit(0).cast("long")
    sides = F.array(
        F.struct(
            a["there"].alias("there"), a["plan"].alias("plan"), n.alias("opening"), zero.alias("joined"),
            F.when(~b["there"], n).otherwise(0).alias("left"), zero.alias("moved_in"),
            F.when(moved, n).otherwise(0).alias("moved_out"), zero.alias("closing"),
        ),
        F.struct(
            b["there"].alias("there"), b["plan"].alias("plan"), zero.alias("opening"),
            F.when(~a["there"], n).otherwise(0).alias("joined"), zero.alias("left"),
            F.when(moved, n).otherwise(0).alias("moved_in"), zero.alias("moved_out"), n.alias("closing"),
        ),
    )
    counts = ["opening", "joined", "left", "moved_in", "moved_out", "closing"]
    return (
        moves.select("month", F.inline(sides)).where("there")
        .groupBy("month", "plan").agg(*[F.sum(c).alias(f"{c}_count") for c in counts])
    )


def monthly_plan_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opening count, joined, left, moved in, moved out and closing count of each plan per month."""
    return plan_movement(clean_rows(spark, data_dir), change_feed(spark, data_dir), MONTH_STARTS)


# Attributes whose combinations are mined.
MINED_COLUMNS = [
    "country", "subscription_type", "subscription_status", "inactive_3_months_flag", "ad_interaction",
    "ad_conversion_to_subscription", "favorite_genre", "most_liked_feature", "desired_future_feature", "primary_device",
]

# Least share of users that hold a combination, and of those with the antecedent that hold the consequent,
# in whole percent.
SUPPORT_PERCENT, CONFIDENCE_PERCENT = 5, 60


#: Items whose presence one number holds, a bit each.
WORD_BITS = 63


def frequent_sets(users: DataFrame, n: int, support_percent: int) -> DataFrame:
    """(items, freq): every combination of values that at least ``support_percent`` of the ``n`` rows hold.

    ``users`` has a text column per attribute; NULL is no item, and the texts of different columns differ.
    Rows are first reduced to their frequent items and counted per combination. There are at most 100 /
    ``support_percent`` such items in a column, so what is left depends on that limit, not on the number of
    users. Sets are then found by size: two that differ in their last item alone make a larger one, which
    is counted over the combinations.
    """
    spark = users.sparkSession
    enough = F.col("freq") * 100 >= F.lit(n) * support_percent
    single = users.select(F.explode(F.array(*users.columns)).alias("item")).groupBy("item").agg(F.count("*").alias("freq"))
    single = sorted(tuple(row) for row in single.where("item IS NOT NULL").where(enough).collect())
    bits = [(item, i // WORD_BITS, 1 << i % WORD_BITS) for i, (item, _) in enumerate(single)]
    words = [f"w{i}" for i in range(-(-len(single) // WORD_BITS))]

    def held(word: int) -> Column:
        """The bits of a row's items in one number."""
        found = F.lit(0).cast("long")
        for c in users.columns:
            bit = F.lit(0).cast("long")
            for item, at, value in bits:
                if at == word and item.startswith(f"{c}="):
                    bit = F.when(F.col(c) == item, F.lit(value).cast("long")).otherwise(bit)
            found = found.bitwiseOR(bit)
        return found

    items = F.array_compact(F.array(*[F.when(F.col(f"w{at}").bitwiseAND(value) != 0, F.lit(item)) for item, at, value in bits]))
    schema = ", ".join(["items array<string>", "freq long", *[f"{w} long" for w in words]])
    rows = [([item], freq, *[value if at == i else 0 for i in range(len(words))]) for (item, at, value), (_, freq) in zip(bits, single)]
    level = found = spark.createDataFrame(rows, schema)
    if not rows:
        return found.select("items", "freq")

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    profiles = users.select(*[held(i).alias(w) for i, w in enumerate(words)]).groupBy(*words).agg(F.count("*").alias("n"))
    profiles = materialize(profiles.repartition(parts), "profiles")
    for _ in users.columns[1:]:
        start, last = F.slice("items", 1, F.size("items") - 1), F.element_at("items", -1)
        a, b = (level.select(start.alias("start"), last.alias(f"last_{s}"), *[F.col(w).alias(f"{s}_{w}") for w in words]) for s in "ab")
        larger = a.join(b, "start").where("last_a < last_b").select(*[F.col(f"a_{w}").bitwiseOR(F.col(f"b_{w}")).alias(f"c_{w}") for w in words])
        holds = reduce(Column.__and__, [F.col(w).bitwiseAND(F.col(f"c_{w}")) == F.col(f"c_{w}") for w in words])
        counted = profiles.join(F.broadcast(larger), holds).groupBy(*[F.col(f"c_{w}").alias(w) for w in words]).agg(F.sum("n").alias("freq"))
        level = materialize(counted.where(enough).select(items.alias("items"), "freq", *words), "frequent-sets")
        if level.isEmpty():
            break
        found = found.union(level)
    return found.select("items", "freq")


def association_rules(
    users: DataFrame, columns: Sequence[str], support_percent: int = SUPPORT_PERCENT, confidence_percent: int = CONFIDENCE_PERCENT
) -> DataFrame:
    """Rules 'who has all of these attributes mostly has that one too'.

    An item is ``column=value``, with the value folded. Both limits are applied to whole counts. How many
    combinations there are depends on the limit, not on the users.
    """
    items = materialize(users.select(*[F.concat(F.lit(f"{c}="), fold(F.col(c).cast("string"))).alias(c) for c in columns]), "profile-items")
    n = items.count()
    frequent = materialize(frequent_sets(items, n, support_percent), "frequent-items")

    split = frequent.where(F.size("items") > 1).select("items", "freq", F.explode("items").alias("consequent"))
    split = split.withColumn("antecedent", F.array_remove("items", F.col("consequent")))
    holding = frequent.select(F.col("items").alias("antecedent"), F.col("freq").alias("antecedent_count"))
    having = frequent.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("freq").alias("consequent_count"))
    rules = split.join(holding, "antecedent").join(having, "consequent")
    confidence = F.col("freq") / F.col("antecedent_count")
    return rules.where(F.col("freq") * 100 >= F.col("antecedent_count") * confidence_percent).select(
        "antecedent", "consequent", F.col("freq").alias("user_count"), (F.col("freq") / F.lit(n)).alias("support"),
        confidence.alias("confidence"), (confidence / (F.col("consequent_count") / F.lit(n))).alias("lift"),
    )


def profile_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Association rules between the profile attributes of all clean users."""
    return association_rules(clean_rows(spark, data_dir), MINED_COLUMNS)


# Reference SQL (DuckDB) for the jobs above; see starmart.plans.sql_parts.

_STARTS = ", ".join(f"(DATE '{a}', DATE '{b}')" for a, b in zip(MONTH_STARTS, MONTH_STARTS[1:]))


def _state_at(name: str, moment: str) -> str:
    """CTE of (month, user_id, plan) for the users present at ``moment`` of each month."""
    return f"""
won_{name} AS (
  SELECT m.month, e.* FROM months m JOIN events e ON e.changed_at < m.{moment}
  QUALIFY row_number() OVER (PARTITION BY m.month, user_id ORDER BY changed_at DESC, update_id DESC) = 1),
{name} AS (
  SELECT m.month, c.user_id, {Q.fold('c.subscription_type')} AS plan FROM months m CROSS JOIN clean c
  WHERE NOT EXISTS (SELECT 1 FROM won_{name} w WHERE w.month = m.month AND w.user_id = c.user_id)
  UNION ALL
  SELECT month, user_id, {Q.fold('subscription_type')} FROM won_{name} WHERE op = 'upsert')"""


MONTHLY_PLAN_MOVEMENT_SQL = f"""
WITH {Q.CLEAN_CTES}, {Q.EVENTS_CTES}, months(month, next) AS (VALUES {_STARTS}),
{_state_at('opened', 'month')}, {_state_at('closed', 'next')},
both_ends AS (
  SELECT coalesce(a.month, b.month) AS month, a.plan AS old, b.plan AS new,
         a.user_id IS NOT NULL AS was, b.user_id IS NOT NULL AS stays
  FROM opened a FULL JOIN closed b ON a.month = b.month AND a.user_id = b.user_id),
per_plan AS (SELECT month, old AS plan FROM both_ends WHERE was UNION SELECT month, new FROM both_ends WHERE stays)
SELECT p.month, p.plan,
       count(*) FILTER (was AND old IS NOT DISTINCT FROM p.plan) AS opening_count,
       count(*) FILTER (NOT was AND new IS NOT DISTINCT FROM p.plan) AS joined_count,
       count(*) FILTER (NOT stays AND old IS NOT DISTINCT FROM p.plan) AS left_count,
       count(*) FILTER (was AND stays AND new IS NOT DISTINCT FROM p.plan AND old IS DISTINCT FROM p.plan) AS moved_in_count,
       count(*) FILTER (was AND stays AND old IS NOT DISTINCT FROM p.plan AND new IS DISTINCT FROM p.plan) AS moved_out_count,
       count(*) FILTER (stays AND new IS NOT DISTINCT FROM p.plan) AS closing_count
FROM per_plan p JOIN both_ends b ON b.month = p.month GROUP BY ALL
"""

_ITEMS = ", ".join(f"'{c}=' || {Q.fold(f'CAST({c} AS VARCHAR)')} AS i{i}" for i, c in enumerate(MINED_COLUMNS))
_ITEM_NAMES = ", ".join(f"i{i}" for i in range(len(MINED_COLUMNS)))

# Every combination of columns is counted; no clean value is NULL, so a NULL item is a column left out.
PROFILE_ASSOCIATION_RULES_SQL = f"""
WITH {Q.CLEAN_CTES}, items AS (SELECT {_ITEMS} FROM clean), total AS (SELECT count(*) AS n FROM clean),
sets AS (
  SELECT list_sort(list_filter([{_ITEM_NAMES}], lambda x: x IS NOT NULL)) AS held, count(*) AS freq
  FROM items GROUP BY CUBE ({_ITEM_NAMES}) HAVING count(*) * 100 >= (SELECT n FROM total) * {SUPPORT_PERCENT}),
split AS (SELECT held, freq, unnest(held) AS consequent FROM sets WHERE len(held) > 1)
SELECT a.held AS antecedent, s.consequent, s.freq AS user_count, s.freq / n AS support,
       s.freq / a.freq AS confidence, s.freq / a.freq / (c.freq / n) AS lift
FROM split s CROSS JOIN total
JOIN sets a ON a.held = list_filter(s.held, lambda x: x <> s.consequent)
JOIN sets c ON c.held = [s.consequent]
WHERE s.freq * 100 >= a.freq * {CONFIDENCE_PERCENT}
"""
