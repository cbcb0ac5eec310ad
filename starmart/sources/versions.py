"""Stored tables that change in one step, however many they are.

Every write of a table makes a new version in a folder of its own, next to the one in use. A small log
under the same root then names the version of each table that counts, all in one row, so readers see
either all old or all new tables. A job that stops before that row leaves the tables as they were; run
again, it writes over the unfinished versions. One job writes to a root at a time.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_SCHEMA = "entry long, versions map<string, int>, purged map<string, int>"


def _last_entry(spark: SparkSession, root: str) -> tuple[int, dict[str, int], dict[str, int]]:
    """Number of the last log entry, the version of each table, and how far old ones are purged."""
    try:
        last = spark.read.schema(LOG_SCHEMA).parquet(f"{root}/_log").orderBy(F.desc("entry")).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        last = None
    return (last.entry, dict(last.versions), dict(last.purged)) if last else (0, {}, {})


def _enter(spark: SparkSession, root: str, entry: int, versions: dict[str, int], purged: dict[str, int]) -> None:
    row = spark.createDataFrame([(entry, versions, purged)], LOG_SCHEMA)
    row.coalesce(1).write.mode("append").parquet(f"{root}/_log")


def version_path(root: str, name: str, version: int) -> str:
    return f"{root}/{name}/version={version}"


def read_current(spark: SparkSession, root: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """The tables as they stand now. They stay readable while newer versions are written."""
    _, versions, _ = _last_entry(spark, root)
    return {name: spark.read.parquet(version_path(root, name, versions[name])) for name in names}


def replace_tables(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> None:
    """Write new versions of ``tables``, in the given order, and put all of them to use at once.

    Tables that aren't named stay as they are. The new rows may be computed from the current ones.
    """
    entry, versions, purged = _last_entry(spark, root)
    new = {name: versions.get(name, 0) + 1 for name in tables}
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(version_path(root, name, new[name]))
    _enter(spark, root, entry + 1, versions | new, purged)


def purge_old_versions(spark: SparkSession, root: str, names: Iterable[str]) -> None:
    """Overwrite the versions no longer in use with empty ones, so that their rows are gone."""
    entry, versions, purged = _last_entry(spark, root)
    for name in names:
        empty = read_current(spark, root, [name])[name].limit(0)
        for version in range(purged.get(name, 0) + 1, versions[name]):
            empty.write.mode("overwrite").parquet(version_path(root, name, version))
        purged[name] = versions[name] - 1
    _enter(spark, root, entry + 1, versions, purged)
