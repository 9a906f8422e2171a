"""Column roles found by name: location keys and time-like columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

# Name fragments that mark a location column.
LOCATION_KEYWORDS = ("street", "location", "address", "area")

# Name fragments that mark a time-like column.
TIME_KEYWORDS = ("date", "time")


def find_column(df: DataFrame, keywords: Sequence[str], exclude: Sequence[str] = ()) -> str:
    """The first column whose lower-cased name contains a keyword (keywords in order).

    Raises ``ValueError`` naming the keywords when no column matches.
    """
    for word in keywords:
        for c in df.columns:
            name = c.lower()
            if word in name and not any(x in name for x in exclude):
                return c
    raise ValueError(f"no column whose name contains any of {list(keywords)}; have {df.columns}")


def location_column(df: DataFrame, preferred: str | None = None) -> str:
    """The location key: ``preferred`` when given, else the first match in table order.

    Identifier columns are left out.
    """
    if preferred is not None:
        if preferred not in df.columns:
            raise ValueError(f"missing location column {preferred!r}; have {df.columns}")
        return preferred
    for name in df.columns:
        lower = name.lower()
        if any(word in lower for word in LOCATION_KEYWORDS) and not lower.endswith(("_id", " id")):
            return name
    raise ValueError(f"no location column; have {df.columns}")


def time_like_columns(df: DataFrame) -> list[str]:
    """Columns whose lower-cased name contains ``date`` or ``time``, in table order."""
    return [c for c in df.columns if any(w in c.lower() for w in TIME_KEYWORDS)]
