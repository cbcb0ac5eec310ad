"""Dictionary mappings, and the warehouse's country-to-continent seed."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.text import fold, title_case

# The warehouse's continent seed: 34 canonical country spellings and their continents.
CONTINENT_OF = {
    "Egypt": "Africa",
    "Kenya": "Africa",
    "Nigeria": "Africa",
    "South Africa": "Africa",
    "China": "Asia",
    "India": "Asia",
    "Indonesia": "Asia",
    "Japan": "Asia",
    "Philippines": "Asia",
    "Saudi Arabia": "Asia",
    "South Korea": "Asia",
    "Thailand": "Asia",
    "Turkey": "Asia",
    "Vietnam": "Asia",
    "Belgium": "Europe",
    "Denmark": "Europe",
    "Finland": "Europe",
    "France": "Europe",
    "Germany": "Europe",
    "Italy": "Europe",
    "Netherlands": "Europe",
    "Norway": "Europe",
    "Russia": "Europe",
    "Spain": "Europe",
    "Sweden": "Europe",
    "UK": "Europe",
    "Canada": "North America",
    "Mexico": "North America",
    "USA": "North America",
    "Australia": "Oceania",
    "New Zealand": "Oceania",
    "Argentina": "South America",
    "Brazil": "South America",
    "Colombia": "South America",
}

UNKNOWN_CONTINENT = "Unknown"


def map_with_default(c: Column, mapping: dict[str, str], default: str | None) -> Column:
    """Map values through a constant dictionary; values not in it give ``default``.

    The dictionary becomes a literal map expression evaluated inside generated code, so no join
    and no Python runs per row.
    """
    if not mapping:
        return F.lit(default)
    literal = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    found = F.try_element_at(literal, c)
    return found if default is None else F.coalesce(found, F.lit(default))


def canonical_country(c: Column | str) -> Column:
    """Canonical spelling of a country value.

    The seed spelling whose lower case equals the folded value, else the value title-cased
    (``initcap`` of the trimmed text). ' usa' and 'USA' both give 'USA'; inner double spaces
    are kept, so 'New  Zealand' stays a name of its own.
    """
    col = F.col(c) if isinstance(c, str) else c
    seed_by_fold = {name.lower(): name for name in CONTINENT_OF}
    return F.coalesce(map_with_default(fold(col), seed_by_fold, None), title_case(col))


def continent_of(c: Column | str) -> Column:
    """Continent of a country value by its fold, 'Unknown' when the seed lacks it."""
    col = F.col(c) if isinstance(c, str) else c
    by_fold = {name.lower(): cont for name, cont in CONTINENT_OF.items()}
    return map_with_default(fold(col), by_fold, UNKNOWN_CONTINENT)
