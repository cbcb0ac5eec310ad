"""Versioning expressions."""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def version_columns(
    as_of: datetime.datetime, open_end: datetime.datetime | None = None
) -> dict[str, Column]:
    """Columns of a first type-2 version: version 1, valid from ``as_of``, open end (NULL)."""
    return {
        "version": F.lit(1).cast("int"),
        "date_from": F.lit(as_of).cast("timestamp"),
        "date_to": F.lit(open_end).cast("timestamp"),
    }
