"""Normalised keys for dirty text columns.

Exports pad titles and names with spaces and mix upper and lower case, so
grouping and look-ups go through a key: white space stripped at both ends,
letters upper-cased (e-mail addresses lower-cased). Accents are kept, so
accented and plain spellings stay different.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c) -> Column:
    """Remove white space (spaces, tabs, line breaks) at both ends."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def text_key(c) -> Column:
    """Stripped and upper-cased text: the case- and padding-blind key."""
    return F.upper(strip_spaces(c))


def title_key(c="title") -> Column:
    """Key of a film title: namesake films (remakes, re-typed titles) share it."""
    return text_key(c)


def name_key(first="first_name", last="last_name") -> Column:
    """Key of a person's name: stripped, upper-cased first and last name joined by one space."""
    return F.concat_ws(" ", text_key(first), text_key(last))


def email_key(c="email") -> Column:
    """Key of a mailbox: stripped and lower-cased; null stays null and never matches."""
    return F.lower(strip_spaces(c))
