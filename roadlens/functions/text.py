"""Text normalisation expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property, as a regex character class
# that both Java regex and RE2 understand.
UNICODE_SPACE_CLASS = (
    r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
    r"\x{202F}\x{205F}\x{3000}]"
)

# The same characters as a string. Trimming looks only at both ends of a text, which costs
# much less than a regular expression that is tried at every character.
UNICODE_SPACES = "".join(
    map(chr, [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
)
# Those of one byte in UTF-8.
ASCII_SPACES = "".join(c for c in UNICODE_SPACES if c.isascii())


def strip_unicode(c: Column) -> Column:
    """Remove leading and trailing Unicode whitespace (tabs included).

    Both ends are compared with every character to trim, so text that has one byte for each
    character, as most has, is trimmed of the few such spaces only.
    """
    narrow = F.octet_length(c) == F.char_length(c)
    return F.when(narrow, F.trim(c, F.lit(ASCII_SPACES))).otherwise(F.trim(c, F.lit(UNICODE_SPACES)))


def clean_text(c: Column) -> Column:
    """Strip Unicode whitespace at both ends and upper-case; a blank result is NULL."""
    return F.nullif(F.upper(strip_unicode(c)), F.lit(""))


def trim_spaces_upper(c: Column) -> Column:
    """Upper-case and remove leading and trailing U+0020 only; tabs stay."""
    return F.trim(F.upper(c))


def collapse_spaces(c: Column) -> Column:
    """Replace every run of Unicode whitespace inside the text by one space."""
    return F.regexp_replace(c, f"{UNICODE_SPACE_CLASS}+", " ")
