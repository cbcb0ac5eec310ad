"""Shared pieces of the reference SQL (DuckDB dialect) that state what the jobs return.

The reference SQL is written independently of the Spark jobs: it uses window functions over
whole tables and DuckDB's own parsers, which is fine for checking small inputs. Input tables are
views named user_behaviour_raw, profile_updates and country_source.
"""

from __future__ import annotations

from starmart.functions.mapping import CONTINENT_OF
from starmart.schema import PROFILE_COLUMNS, RAW_COLUMNS, SOURCE_COLUMNS

# Characters removed from both ends when a value is trimmed.
_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"


def strip(x: str) -> str:
    return f"trim({x}, {_WS})"


def fold(x: str) -> str:
    return f"lower({strip(x)})"


def initcap(x: str) -> str:
    """Lower-case, then upper-case the first character of each space-separated word."""
    return (
        f"array_to_string(list_transform(string_split(lower({x}), ' '), "
        f"lambda w: upper(w[1]) || w[2:]), ' ')"
    )


def day(x: str) -> str:
    """A valid yyyy-MM-dd, yyyy/MM/dd or yyyy-MM-dd HH:mm:ss text as a DATE, else NULL."""
    s = strip(x)
    shapes = (
        f"regexp_matches({s}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
        f"OR regexp_matches({s}, '^[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}$') "
        f"OR regexp_matches({s}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$')"
    )
    parsed = (
        f"coalesce(try_strptime({s}, '%Y-%m-%d'), try_strptime({s}, '%Y/%m/%d'), "
        f"try_strptime({s}, '%Y-%m-%d %H:%M:%S'))"
    )
    return f"CASE WHEN {shapes} THEN CAST({parsed} AS DATE) END"


SEED_CTE = "seed(fold, name, continent) AS (VALUES {})".format(
    ", ".join(f"('{n.lower()}', '{n}', '{c}')" for n, c in CONTINENT_OF.items())
)

_SRC = ", ".join(SOURCE_COLUMNS)
_NOT_NULL = " AND ".join(f"{c} IS NOT NULL" for c in SOURCE_COLUMNS)
_PARSED = ", ".join(
    (f"{day('signup_date')} AS signup_date" if c == "signup_date" else c) for c in RAW_COLUMNS
)

# CTEs ending in clean(<18 source columns>): one valid row per user.
CLEAN_CTES = f"""
parsed AS (SELECT {_PARSED} FROM user_behaviour_raw),
complete_rows AS (
  SELECT * FROM parsed
  WHERE {_NOT_NULL} AND NOT isnan(avg_listening_hours_per_week)),
distinct_rows AS (SELECT DISTINCT * FROM complete_rows),
latest AS (
  SELECT * FROM distinct_rows
  QUALIFY exported_at = max(exported_at) OVER (PARTITION BY user_id)),
clean AS (
  SELECT {_SRC} FROM latest
  QUALIFY count(*) OVER (PARTITION BY user_id) = 1)
"""

# CTEs adding split(<18 source columns>, split): the exact seeded 20% holdout.
SPLIT_CTES = CLEAN_CTES + """,
ranked AS (
  SELECT *, row_number() OVER (ORDER BY md5('1:' || CAST(user_id AS VARCHAR)), user_id) AS rn,
         count(*) OVER () AS n
  FROM clean),
split AS (
  SELECT * EXCLUDE (rn, n),
         CASE WHEN rn <= round(0.2 * n) THEN 'holdout' ELSE 'main' END AS split
  FROM ranked),
main AS (SELECT * EXCLUDE (split) FROM split WHERE split = 'main')
"""

# CTEs of the star over clean(...) (dimensions without their as-of columns).
STAR_TAIL_CTES = f"""
{SEED_CTE},
country_members AS (
  SELECT {fold('name')} AS fold, arg_min(id, id) AS country_id, arg_min({strip('name')}, id) AS trimmed
  FROM country_source GROUP BY 1),
dim_country AS (
  SELECT CAST(row_number() OVER (ORDER BY coalesce(seed.name, {initcap('trimmed')})) AS BIGINT) AS country_tk,
         country_id, coalesce(seed.name, {initcap('trimmed')}) AS name,
         coalesce(seed.continent, 'Unknown') AS continent
  FROM country_members m LEFT JOIN seed ON seed.fold = m.fold),
dim_date AS (
  SELECT CAST(row_number() OVER (ORDER BY full_date) AS INT) AS date_tk, full_date,
         CAST(year(full_date) AS INT) AS year, CAST(quarter(full_date) AS INT) AS quarter,
         CAST(month(full_date) AS INT) AS month, strftime(full_date, '%B') AS month_name,
         strftime(full_date, '%A') AS day_name
  FROM (SELECT DISTINCT signup_date AS full_date FROM clean)),
dim_subscription AS (
  SELECT CAST(row_number() OVER (ORDER BY type_name, status) AS BIGINT) AS subscription_tk,
         type_name, status
  FROM (SELECT DISTINCT subscription_type AS type_name, subscription_status AS status FROM clean)),
dim_engagement AS (
  SELECT CAST(row_number() OVER (ORDER BY device_name, ad_interaction, most_liked_feature) AS BIGINT)
           AS engagement_tk, device_name, ad_interaction, most_liked_feature
  FROM (SELECT DISTINCT primary_device AS device_name, ad_interaction, most_liked_feature FROM clean)),
fact AS (
  SELECT CAST(row_number() OVER (ORDER BY c.country_tk NULLS FIRST, d.date_tk, s.subscription_tk,
                                 e.engagement_tk, u.user_id) AS BIGINT) AS fact_tk,
         c.country_tk, d.date_tk, s.subscription_tk, e.engagement_tk, u.age,
         u.avg_listening_hours_per_week AS listening_hours, u.playlists_created,
         u.avg_skips_per_day AS skips_per_day, u.music_suggestion_rating_1_to_5 AS suggestion_rating,
         u.months_inactive,
         CASE WHEN u.ad_conversion_to_subscription = 'Yes' THEN 1 ELSE 0 END AS ad_conversion
  FROM clean u
  LEFT JOIN dim_country c ON {fold('c.name')} = {fold('u.country')}
  LEFT JOIN dim_date d ON d.full_date = u.signup_date
  LEFT JOIN dim_subscription s ON s.type_name = u.subscription_type AND s.status = u.subscription_status
  LEFT JOIN dim_engagement e ON e.device_name = u.primary_device AND e.ad_interaction = u.ad_interaction
       AND e.most_liked_feature = u.most_liked_feature)
"""

# CTEs of the star over all clean rows.
STAR_CTES = CLEAN_CTES + "," + STAR_TAIL_CTES


def canon_ctes(source: str) -> str:
    """CTEs giving canon(<columns of source>, canonical_name, continent) for users in source."""
    return f"""{SEED_CTE},
canon AS (
  SELECT u.*,
         CASE WHEN u.country IS NOT NULL THEN coalesce(seed.name, {initcap(strip('u.country'))}) END
           AS canonical_name,
         CASE WHEN u.country IS NOT NULL THEN coalesce(seed.continent, 'Unknown') END AS continent
  FROM {source} u LEFT JOIN seed ON seed.fold = {fold('u.country')})
"""


# CTEs giving events(<feed columns>) = one row per update_id with op in lower case.
EVENTS_CTES = """
events AS (
  SELECT * REPLACE (lower(op) AS op) FROM profile_updates
  QUALIFY row_number() OVER (PARTITION BY update_id ORDER BY received_at) = 1)
"""

PROFILE_LIST = ", ".join(PROFILE_COLUMNS)


def upserted(events_source: str) -> str:
    """SELECT of current user rows after applying the winners of ``events_source``."""
    cols = ", ".join(
        (f"{day('w.signup_date')} AS signup_date" if c == "signup_date" else f"w.{c}")
        for c in PROFILE_COLUMNS
    )
    return f"""
winners AS (
  SELECT * FROM {events_source}
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, update_id DESC) = 1),
current_rows AS (
  SELECT c.*, CAST(NULL AS TIMESTAMP) AS updated_at FROM clean c
  WHERE c.user_id NOT IN (SELECT user_id FROM winners)
  UNION ALL
  SELECT w.user_id, {cols}, w.changed_at AS updated_at FROM winners w WHERE w.op = 'upsert')
"""
