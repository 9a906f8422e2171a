"""Column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE_CLASS = r"\x20\x09-\x0D"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also where ``body`` loops over it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def text_or_empty(text: Column) -> Column:
    return F.coalesce(text.cast("string"), F.lit(""))


def words(text: Column) -> Column:
    """The runs of characters other than ASCII white space, in order."""
    return F.array_remove(F.split(text, f"[{SPACE_CLASS}]+"), "")


def count_in_class(text: Column, char_class: str) -> Column:
    """How many characters of ``text`` the inside of a regex class matches."""
    return F.length(F.regexp_replace(text, f"[^{char_class}]+", "")).cast("long")


def lower_ascii(text: Column) -> Column:
    """``text`` with only the letters A-Z lower-cased."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))
