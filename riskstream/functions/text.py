"""Text helpers for profile fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def birth_year(birth_day: Column) -> Column:
    """The text before the first hyphen, or the whole text when there is none.

    The year is not validated: `02/03/1999` comes through whole and an empty
    birthday gives an empty year. Null stays null.
    """
    return F.substring_index(birth_day, "-", 1)


def strip_white_space(text: Column) -> Column:
    """Text without leading and trailing white space (Unicode white space, not only blanks)."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def normalize_email(email: Column) -> Column:
    """Email with surrounding white space removed and letters lower-cased (Unicode rules)."""
    return F.lower(strip_white_space(email))


def usable(text: Column) -> Column:
    """The text itself when it is neither null nor empty, else null."""
    return F.when(text != "", text)
