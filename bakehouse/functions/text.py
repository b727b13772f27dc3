"""Text normalisation shared by loaders, reports and checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outer white space: space, tab, line feed, carriage return, form feed, vertical tab.
_OUTER_SPACE = r"^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$"

# Sale statuses the shop reports on, as their normalised keys.
BILLED = "FATURADO"
CANCELLED = "CANCELADO"
OPEN = "EM ABERTO"
STATUS_DOMAIN = (BILLED, CANCELLED, OPEN)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_outer(c: Column | str) -> Column:
    """Remove outer white space (Spark's ``trim`` removes spaces only)."""
    return F.regexp_replace(_col(c), _OUTER_SPACE, "")


def status_key(c: Column | str) -> Column:
    """Normalised sale status: outer white space removed, upper-cased; inner spaces kept."""
    return F.upper(strip_outer(c))


def first_word_lower(c: Column | str) -> Column:
    """Lower-cased text before the first space, after removing outer white space."""
    return F.substring_index(F.lower(strip_outer(c)), " ", 1)


def collapse_spaces_lower(c: Column | str) -> Column:
    """Trimmed, inner white-space runs collapsed to one space, lower-cased."""
    return F.lower(F.regexp_replace(strip_outer(c), r"\s+", " "))


def digits_only(c: Column | str) -> Column:
    return F.regexp_replace(_col(c), r"[^0-9]", "")
