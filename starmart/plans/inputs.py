"""The warehouse's input tables and the shared first steps over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.clean import clean_users
from starmart.operators.history import distinct_events
from starmart.operators.sample import split_exact
from starmart.schema import RAW_COLUMNS
from starmart.session import materialize
from starmart.sources.files import read_table

HOLDOUT_FRACTION = 0.2
SPLIT_SEED = 1


def stored_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw user export with the columns and headers that it is stored with."""
    return read_table(spark, data_dir, "user_behaviour_raw")


def raw_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 19 columns of the raw user export that the warehouse loads."""
    return stored_export(spark, data_dir).select(*RAW_COLUMNS)


def change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw profile change feed."""
    return read_table(spark, data_dir, "profile_updates")


def country_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The operational country table (id, name)."""
    return read_table(spark, data_dir, "country_source")


def clean_rows(spark: SparkSession, data_dir: str, *, stored: bool = False) -> DataFrame:
    """One valid row per user (see ``clean_users``).

    With ``stored`` the rows are computed once and written to the checkpoint folder, for jobs
    that read them several times (dimensions, numbering, splits).
    """
    clean = clean_users(raw_export(spark, data_dir))
    return materialize(clean, "clean-users") if stored else clean


def split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows with ``split`` = 'main' or 'holdout' (exact 20% seeded hash sample)."""
    return split_exact(
        clean_rows(spark, data_dir, stored=True),
        "user_id",
        fraction=HOLDOUT_FRACTION,
        seed=SPLIT_SEED,
    )


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct change events (one per update_id), op in lower case."""
    return distinct_events(change_feed(spark, data_dir))
