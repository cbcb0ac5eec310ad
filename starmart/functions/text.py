"""Text normalization expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by strip_ws at either end of a value.
WHITESPACE = " \t\n\r\f\u000b"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove outer white space; inner spaces are kept."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def fold(c: Column | str) -> Column:
    """Fold a name for matching: outer white space removed, lower case."""
    return F.lower(strip_ws(c))


def title_case(c: Column | str) -> Column:
    """Strip outer white space, then upper-case the first letter of each space-separated word
    and lower-case the rest (``initcap``): ' new  zealand' becomes 'New  Zealand'."""
    return F.initcap(strip_ws(c))


def flag_to_int(c: Column | str, true_value: str = "Yes") -> Column:
    """1 when the text is exactly ``true_value``; 0 otherwise, NULL included."""
    return F.when(_col(c) == F.lit(true_value), F.lit(1)).otherwise(F.lit(0)).cast("int")
