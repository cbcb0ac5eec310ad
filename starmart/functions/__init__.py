"""Column expressions (JVM-side, codegen-friendly) shared by the operators."""

from starmart.functions.dates import date_names, date_parts, iso_date, month_start, parse_day
from starmart.functions.mapping import (
    CONTINENT_OF,
    canonical_country,
    continent_of,
    map_with_default,
)
from starmart.functions.text import flag_to_int, fold, strip_ws, title_case
from starmart.functions.values import version_columns

__all__ = [
    "CONTINENT_OF",
    "canonical_country",
    "continent_of",
    "date_names",
    "date_parts",
    "flag_to_int",
    "fold",
    "iso_date",
    "map_with_default",
    "month_start",
    "parse_day",
    "strip_ws",
    "title_case",
    "version_columns",
]
