"""Calendar features derived from a report date and an HHMM clock time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyspark.sql import types as T

from roadlens.functions.dates import (
    hour_from_hhmm,
    parse_report_date,
    rush_flag,
    weekday_monday_first,
    weekday_name,
    weekday_sunday_first,
)
from roadlens.operators.columns import time_like_columns


def add_calendar_features(
    df: DataFrame,
    date_col: str = "date_occurred",
    time_col: str = "time_occurred",
    week_start: str = "monday",
    untimed_hour_zero: bool = True,
) -> DataFrame:
    """Add ``occurred_date, hour, day_of_week, month, year, is_rush``.

    ``occurred_date`` is ``date_col`` read by :func:`parse_report_date` (or taken
    as is when it already is a date or timestamp). ``hour`` comes from the HHMM
    ``time_col``; when ``untimed_hour_zero`` is set, a dated report without a
    time gets hour 0. ``week_start`` picks Monday = 1 or Sunday = 1.
    """
    for name in (date_col, time_col):
        if name not in df.columns:
            raise ValueError(f"missing column {name!r}; have {df.columns}")
    dtype = df.schema[date_col].dataType.simpleString()
    raw = F.col(f"`{date_col}`")
    d = raw.cast("date") if dtype in ("date", "timestamp", "timestamp_ntz") else parse_report_date(raw)
    if week_start not in ("monday", "sunday"):
        raise ValueError("week_start must be 'monday' or 'sunday'")
    dow = weekday_monday_first if week_start == "monday" else weekday_sunday_first
    t = F.col(f"`{time_col}`")
    out = df.withColumn("occurred_date", d)
    od = F.col("occurred_date")
    hour = hour_from_hhmm(t, od if untimed_hour_zero else None)
    out = out.withColumns(
        {
            "hour": hour,
            "day_of_week": dow(od),
            "month": F.month(od).cast("int"),
            "year": F.year(od).cast("int"),
        }
    )
    return out.withColumn("is_rush", rush_flag(F.col("hour")))


def add_weekday_name(df: DataFrame, day_col: str = "day_of_week") -> DataFrame:
    """Add ``day_name``, the English name of a Monday-first weekday number."""
    return df.withColumn("day_name", weekday_name(F.col(day_col)))


def add_timestamp_features(df: DataFrame, ts_col: str | None = None, week_start: str = "sunday") -> DataFrame:
    """Add ``hour, day_of_week, month, year, is_rush`` from a timestamp column.

    ``ts_col`` defaults to the first time-like column (name containing ``date``
    or ``time``) that holds a date or timestamp; the table is returned
    unchanged when there is none. Weekdays start on ``week_start`` (= 1).
    """
    if ts_col is None:
        typed = [
            c
            for c in time_like_columns(df)
            if isinstance(df.schema[c].dataType, (T.TimestampType, T.TimestampNTZType, T.DateType))
        ]
        if not typed:
            return df
        ts_col = typed[0]
    ts = F.col(f"`{ts_col}`")
    dow = weekday_monday_first if week_start == "monday" else weekday_sunday_first
    out = df.withColumns(
        {
            "hour": F.hour(ts).cast("int"),
            "day_of_week": dow(ts),
            "month": F.month(ts).cast("int"),
            "year": F.year(ts).cast("int"),
        }
    )
    return out.withColumn("is_rush", rush_flag(F.col("hour")))


def auto_timestamps(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Convert time-like text columns to timestamps where any row parses.

    Candidates are string columns whose name contains ``date`` or ``time``
    (numeric columns such as HHMM times are left alone: a bare number is not a
    date). Each is read by the report-date rule, falling back to an ISO
    timestamp cast; a column is replaced when at least one row parses, and the
    converted columns move to the end. One aggregation tests every candidate.
    """
    candidates = columns or [
        c for c in time_like_columns(df) if isinstance(df.schema[c].dataType, T.StringType)
    ]
    if not candidates:
        return df

    def parsed(c: str):
        text = F.col(f"`{c}`")
        return F.coalesce(
            parse_report_date(F.trim(text)).cast(T.TimestampNTZType()),
            F.try_to_timestamp(text).cast(T.TimestampNTZType()),
        )

    hits = df.agg(*[F.count(parsed(c)).alias(f"c{i}") for i, c in enumerate(candidates)]).first()
    convert = [c for i, c in enumerate(candidates) if hits[f"c{i}"] > 0]
    keep = [c for c in df.columns if c not in convert]
    return df.select(*[F.col(f"`{c}`") for c in keep], *[parsed(c).alias(c) for c in convert])
