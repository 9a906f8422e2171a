"""Row selection: period/area filters and reproducible keyed samples."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_period(
    df: DataFrame,
    start: dt.date | None = None,
    end: dt.date | None = None,
    hours: tuple[int, int] | None = None,
    areas: Sequence[str] | None = None,
    date_col: str = "occurred_date",
) -> DataFrame:
    """Keep rows inside an inclusive date range, hour range and area set.

    Each bound is optional; NULL values never match a given bound. The
    predicates are plain comparisons, so Spark pushes them into a Parquet scan.
    """
    cond: Column = F.lit(True)
    if start is not None:
        cond = cond & (F.col(date_col) >= F.lit(start))
    if end is not None:
        cond = cond & (F.col(date_col) <= F.lit(end))
    if hours is not None:
        cond = cond & F.col("hour").between(hours[0], hours[1])
    if areas is not None:
        cond = cond & F.col("area_name").isin(*areas)
    return df.where(cond)


def keyed_sample(df: DataFrame, fraction: float, seed: int = 42, key: str = "dr_number") -> DataFrame:
    """Reproducible sample chosen by key, the same in every engine and run.

    A row is kept when the first 8 hex digits of ``md5("<seed>:<key>")``, read
    as an unsigned 32-bit number, are below ``fraction * 2**32``. Rows with a
    NULL key are never kept; all rows of a kept key are kept.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return df.where(F.col(key).isNotNull() & (bucket < F.lit(fraction * 2**32)))
