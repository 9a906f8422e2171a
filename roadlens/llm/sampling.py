"""Bounded samples of large tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The 64-bit hashes, from the smallest on.
_LOWEST, _HASHES = -(2**63), 2**64


def hashed_sample(rows: DataFrame, size: int) -> DataFrame:
    """At most ``size`` different rows, always the same ones: those with the smallest hashes.

    The rows are counted first, so that only about one and a half times ``size`` rows leave the
    tasks, however many tasks there are. Now and then a few rows less than ``size`` come out.
    """
    total = rows.count()
    order = F.xxhash64(*rows.columns)
    if total > 1.5 * size:
        rows = rows.where(order < _LOWEST + int(1.5 * size / total * _HASHES))
    return rows.distinct().orderBy(order, *rows.columns).limit(size)
