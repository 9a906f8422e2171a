"""Hour-by-weekday flow: long form, matrix, mean cell, weekday names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions.dates import weekday_name
from roadlens.operators.features import add_weekday_name
from roadlens.operators.frequency import busiest_first, count_by

WEEKDAYS = range(1, 8)


def flow_patterns(incidents: DataFrame, weight: str | None = None) -> DataFrame:
    """Incidents per (hour, weekday) with the weekday's English name, busiest first.

    NULL hours and weekdays are kept as values.
    """
    return (
        count_by(incidents, ["hour", "day_of_week"], weight=weight)
        .withColumn("day_name", weekday_name(F.col("day_of_week")))
        .orderBy(*busiest_first("incident_count", "hour", "day_of_week"))
    )


def _timed_and_dated(incidents: DataFrame) -> DataFrame:
    return incidents.where(F.col("hour").isNotNull() & F.col("day_of_week").isNotNull())


def flow_matrix(incidents: DataFrame, weight: str | None = None) -> DataFrame:
    """One row per hour and a count column per weekday (``day_1`` = Monday), zero-filled.

    The seven cells are conditional counts of one hash aggregate, so the matrix
    always has seven columns, even when a weekday never occurs.
    """
    w = F.lit(1) if weight is None else F.col(weight)
    cells = {
        f"day_{d}": F.coalesce(F.sum(F.when(F.col("day_of_week") == d, w)), F.lit(0)).cast("long")
        for d in WEEKDAYS
    }
    return (
        _timed_and_dated(incidents)
        .groupBy("hour")
        .agg(*[c.alias(name) for name, c in cells.items()])
        .orderBy("hour")
    )


def flow_matrix_mean(incidents: DataFrame) -> DataFrame:
    """Mean matrix cell: incidents / (observed hours * observed weekdays); NULL when empty."""
    return _timed_and_dated(incidents).agg(
        F.try_divide(
            F.count(F.lit(1)),
            F.count_distinct("hour") * F.count_distinct("day_of_week"),
        )
        .cast("double")
        .alias("mean_cell")
    )


def weekday_names(incidents: DataFrame) -> DataFrame:
    """All incident columns plus ``day_name`` (Monday ... Sunday)."""
    return add_weekday_name(incidents)


FLOW_PATTERNS_SQL = """
SELECT hour, day_of_week, count(*) AS incident_count,
  CASE day_of_week WHEN 1 THEN 'Monday' WHEN 2 THEN 'Tuesday' WHEN 3 THEN 'Wednesday'
    WHEN 4 THEN 'Thursday' WHEN 5 THEN 'Friday' WHEN 6 THEN 'Saturday' WHEN 7 THEN 'Sunday' END AS day_name
FROM incidents GROUP BY hour, day_of_week
ORDER BY incident_count DESC, hour ASC NULLS LAST, day_of_week ASC NULLS LAST
"""

FLOW_MATRIX_SQL = """
SELECT hour,
  CAST(count(*) FILTER (WHERE day_of_week = 1) AS BIGINT) AS day_1,
  CAST(count(*) FILTER (WHERE day_of_week = 2) AS BIGINT) AS day_2,
  CAST(count(*) FILTER (WHERE day_of_week = 3) AS BIGINT) AS day_3,
  CAST(count(*) FILTER (WHERE day_of_week = 4) AS BIGINT) AS day_4,
  CAST(count(*) FILTER (WHERE day_of_week = 5) AS BIGINT) AS day_5,
  CAST(count(*) FILTER (WHERE day_of_week = 6) AS BIGINT) AS day_6,
  CAST(count(*) FILTER (WHERE day_of_week = 7) AS BIGINT) AS day_7
FROM incidents WHERE hour IS NOT NULL AND day_of_week IS NOT NULL
GROUP BY hour ORDER BY hour
"""

FLOW_MATRIX_MEAN_SQL = """
SELECT CASE WHEN count(*) = 0 THEN NULL
  ELSE count(*) / (count(DISTINCT hour) * count(DISTINCT day_of_week)) END AS mean_cell
FROM incidents WHERE hour IS NOT NULL AND day_of_week IS NOT NULL
"""

WEEKDAY_NAMES_SQL = """
SELECT *, CASE day_of_week WHEN 1 THEN 'Monday' WHEN 2 THEN 'Tuesday' WHEN 3 THEN 'Wednesday'
    WHEN 4 THEN 'Thursday' WHEN 5 THEN 'Friday' WHEN 6 THEN 'Saturday' WHEN 7 THEN 'Sunday' END AS day_name
FROM incidents
"""
