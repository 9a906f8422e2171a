"""Cleaning: drop empty rows and exact copies, normalise text.

Two cleaning styles are offered.

* ``clean_exact`` (the default) removes copies by comparing rows exactly as
  stored, then normalises text. Look-alike reports that differ only in case or
  padding stay separate, so distinct reports are never merged by accident.
* ``clean_normalized`` (in :mod:`roadlens.plans.jobs`) first drops the report
  number and normalises text, then removes copies, so look-alike reports merge.

Copy removal is the only full-width shuffle of the preprocessing. Spark plans it
as a partial aggregation before the shuffle, so a group of copies, however
large, leaves each map task as a single row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.functions.text import clean_text, strip_unicode, trim_spaces_upper

# Identifier columns dropped by the normalising cleaner (compared lower-cased).
IDENTIFIER_COLUMNS = ("report_id", "case_id", "dr_number")


def _any_set(df: DataFrame) -> Column:
    """True when at least one column of the row is not NULL.

    Written as one ``greatest`` over the per-column tests rather than a chain
    of ORs or additions: the optimizer's constraint inference expands such
    chains combinatorially on wide tables.
    """
    tests = [F.col(c).isNotNull() for c in _quoted(df)]
    return tests[0] if len(tests) == 1 else F.greatest(*tests)


def _quoted(df: DataFrame) -> list[str]:
    return [f"`{c}`" for c in df.columns]


def empty_row(df: DataFrame) -> Column:
    """True when every column of the row is NULL."""
    return ~_any_set(df)


def drop_empty_rows(df: DataFrame) -> DataFrame:
    """Drop rows whose every column is NULL."""
    return df.where(_any_set(df))


def drop_exact_copies(df: DataFrame) -> DataFrame:
    """Keep one row of each group of rows equal in all columns (NULLs equal)."""
    return df.dropDuplicates()


def row_digest(df: DataFrame) -> Column:
    """A digest of all columns, equal for exact copies only."""
    # 0.0 and -0.0 are the same value. By default JSON shows only milliseconds.
    values = F.struct(*[F.col(c) + F.lit(0.0) if t == "double" else F.col(c) for c, t in df.dtypes])
    return F.sha2(F.to_json(values, {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}), 256)


def row_keys(df: DataFrame) -> list[Column]:
    """Two 64-bit hashes of all columns, cheaper than :func:`row_digest`.

    For rows of the same report and arrival, which alone are compared by them.
    """
    # Hashing skips NULLs, so where they are is hashed too.
    missing = F.array(*[F.col(c).isNull() for c in _quoted(df)])
    return [F.xxhash64(F.lit(seed), missing, *_quoted(df)).alias(f"_row_{seed}") for seed in (0, 1)]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def normalize_text(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Strip Unicode whitespace, upper-case, and turn blanks into NULL in string columns."""
    cols = string_columns(df) if columns is None else columns
    return df.withColumns({c: clean_text(F.col(f"`{c}`")) for c in cols})


def normalize_text_spaces_only(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Upper-case and trim U+0020 spaces in string columns; NULL stays NULL."""
    cols = string_columns(df) if columns is None else columns
    return df.withColumns({c: trim_spaces_upper(F.col(f"`{c}`")) for c in cols})


def fill_text(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Missing text becomes ``''``, then strip Unicode whitespace and upper-case."""
    cols = string_columns(df) if columns is None else columns
    return df.withColumns({c: F.upper(strip_unicode(F.coalesce(F.col(f"`{c}`"), F.lit("")))) for c in cols})


def drop_identifier_columns(df: DataFrame, names: tuple[str, ...] = IDENTIFIER_COLUMNS) -> DataFrame:
    """Drop columns whose lower-cased name is one of ``names``."""
    return df.drop(*[c for c in df.columns if c.lower() in names])


def clean_exact(df: DataFrame, blanks: str = "null") -> DataFrame:
    """Default cleaning: drop empty rows, drop exact copies, then normalise text.

    ``blanks`` picks what missing or blank text becomes: ``"null"`` (default)
    or ``"empty"`` (missing text filled with ``''``).
    """
    rows = df.transform(drop_empty_rows).transform(drop_exact_copies)
    if blanks == "empty":
        return fill_text(rows)
    if blanks != "null":
        raise ValueError("blanks must be 'null' or 'empty'")
    return normalize_text(rows)
