"""Helpers comparing a Spark result with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import datetime
import math

import duckdb

INPUT_TABLES = ["user_behaviour_raw", "profile_updates", "country_source"]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    cols = [c.lower() for c in rel.columns]
    rows = rel.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if v is None:
        return ("0", "")
    if isinstance(v, bool):
        return ("1", str(v))
    if isinstance(v, float):
        if math.isnan(v):
            return ("2", "nan")
        return ("2", f"{v:.9g}")
    if isinstance(v, int):
        return ("2", f"{float(v):.9g}")
    if isinstance(v, datetime.datetime):
        return ("3", v.replace(tzinfo=None).isoformat())
    if isinstance(v, datetime.date):
        return ("4", v.isoformat())
    return ("5", str(v))


def normalized(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def diff(spark_cols, spark_rows, ref_cols, ref_rows, limit: int = 5) -> str | None:
    """None when equal; otherwise a short description of the difference."""
    if list(spark_cols) != list(ref_cols):
        return f"columns differ: {list(spark_cols)} vs {list(ref_cols)}"
    a, b = normalized(spark_rows), normalized(ref_rows)
    if a == b:
        return None
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:limit]
    only_b = [r for r in b if r not in sa][:limit]
    return (
        f"rows differ: spark {len(a)} vs reference {len(b)}; "
        f"only spark: {only_a}; only reference: {only_b}"
    )
