"""Hour-of-day reports: distribution with shares, peak hours, rankings, profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions.dates import hour_label
from roadlens.operators.features import add_timestamp_features
from roadlens.operators.frequency import (
    busiest_first,
    count_by,
    top_fraction,
    total_of,
    with_percentage,
)

# Share of hour groups left out of the peak-hours report: the busiest quarter is kept.
PEAK_THRESHOLD = 0.75


def hourly_distribution(incidents: DataFrame, weight: str | None = None) -> DataFrame:
    """Incidents per hour (NULL hour its own group) with the share of all incidents.

    ``timed_count`` counts the group's incidents with a non-NULL hour. Busiest
    first, ties by hour ascending, NULL last.
    """
    counts = count_by(incidents, ["hour"], timed_col="hour", weight=weight)
    return (
        with_percentage(counts, total_of(counts))
        .select("hour", "incident_count", "timed_count", "percentage")
        .orderBy(*busiest_first("incident_count", "hour"))
    )


def peak_hours(incidents: DataFrame, threshold: float = PEAK_THRESHOLD) -> DataFrame:
    """The busiest ``1 - threshold`` of the hourly distribution's rows (rounded down)."""
    return top_fraction(
        hourly_distribution(incidents), busiest_first("incident_count", "hour"), threshold
    )


def hour_ranking(incidents: DataFrame, weight: str | None = None) -> DataFrame:
    """Hours with an incident count and an ``HH:00`` label, busiest first; NULL hours left out."""
    return (
        count_by(incidents.where(F.col("hour").isNotNull()), ["hour"], weight=weight)
        .withColumn("hour_label", hour_label(F.col("hour")))
        .orderBy(*busiest_first("incident_count", "hour"))
    )


def hourly_profile(incidents: DataFrame) -> DataFrame:
    """Incidents per hour in clock order, NULL hour last."""
    return count_by(incidents, ["hour"]).orderBy(F.col("hour").asc_nulls_last())


def daily_average_by_hour(incidents: DataFrame) -> DataFrame:
    """Average incidents per day at each hour, over the days that had incidents.

    Days and counts both come from one count per day and hour, made once.
    """
    dated = incidents.where(F.col("occurred_date").isNotNull())
    daily = count_by(dated, ["occurred_date", "hour"], name="n").checkpoint()
    days = daily.select(F.count_distinct("occurred_date")).scalar()
    return (
        count_by(daily.where(F.col("hour").isNotNull()), ["hour"], weight="n")
        .withColumn("daily_average", F.col("incident_count") / days)
        .orderBy("hour")
    )


def arrival_hour_profile(incidents: DataFrame) -> DataFrame:
    """Incidents per weekday (Sunday = 1) and hour of arrival in the feed, with their share."""
    keys = ["arrival_day_of_week", "arrival_hour", "arrival_is_rush"]
    counts = count_by(timestamp_features(incidents), keys)
    return with_percentage(counts, total_of(counts)).orderBy(*[F.col(k).asc_nulls_last() for k in keys])


def timestamp_features(incidents: DataFrame) -> DataFrame:
    """Calendar features of each report's arrival in the feed, as written, without time-zone shift."""
    features = add_timestamp_features(incidents.select("dr_number", "ingest_ts"), "ingest_ts")
    return features.select(
        "dr_number",
        "ingest_ts",
        *[F.col(c).alias(f"arrival_{c}") for c in ("hour", "day_of_week", "month", "year", "is_rush")],
    )


# DuckDB SQL for the reports above, over ``incidents``.
HOURLY_DISTRIBUTION_SQL = """
SELECT hour, incident_count, timed_count,
  CAST((incident_count * 20000 + total) // (2 * total) AS DOUBLE) / 100 AS percentage
FROM (
  SELECT hour, count(*) AS incident_count, count(hour) AS timed_count,
    sum(count(*)) OVER () AS total
  FROM incidents GROUP BY hour
)
ORDER BY incident_count DESC, hour ASC NULLS LAST
"""

PEAK_HOURS_SQL = """
SELECT hour, incident_count, timed_count, percentage FROM (
  SELECT *, row_number() OVER (ORDER BY incident_count DESC, hour ASC NULLS LAST) AS rn,
    count(*) OVER () AS groups
  FROM (""" + HOURLY_DISTRIBUTION_SQL + """)
)
WHERE rn <= floor(groups * (1 - 0.75))
ORDER BY incident_count DESC, hour ASC NULLS LAST
"""

HOUR_RANKING_SQL = """
SELECT hour, count(*) AS incident_count, lpad(CAST(hour AS VARCHAR), 2, '0') || ':00' AS hour_label
FROM incidents WHERE hour IS NOT NULL GROUP BY hour
ORDER BY incident_count DESC, hour
"""

HOURLY_PROFILE_SQL = """
SELECT hour, count(*) AS incident_count FROM incidents GROUP BY hour ORDER BY hour NULLS LAST
"""

DAILY_AVERAGE_BY_HOUR_SQL = """
SELECT hour, count(*) AS incident_count,
  count(*) / (SELECT count(DISTINCT occurred_date) FROM incidents WHERE occurred_date IS NOT NULL) AS daily_average
FROM incidents WHERE occurred_date IS NOT NULL AND hour IS NOT NULL
GROUP BY hour ORDER BY hour
"""

TIMESTAMP_FEATURES_SQL = """
SELECT dr_number, ingest_ts, CAST(hour(ingest_ts) AS INTEGER) AS arrival_hour,
  CAST(dayofweek(ingest_ts) + 1 AS INTEGER) AS arrival_day_of_week,
  CAST(month(ingest_ts) AS INTEGER) AS arrival_month, CAST(year(ingest_ts) AS INTEGER) AS arrival_year,
  CAST(CASE WHEN hour(ingest_ts) IN (7, 8, 9, 16, 17, 18) THEN 1 ELSE 0 END AS INTEGER) AS arrival_is_rush
FROM incidents
"""

ARRIVAL_HOUR_PROFILE_SQL = f"""
SELECT arrival_day_of_week, arrival_hour, arrival_is_rush, incident_count,
  CAST((incident_count * 20000 + total) // (2 * total) AS DOUBLE) / 100 AS percentage
FROM (
  SELECT arrival_day_of_week, arrival_hour, arrival_is_rush, count(*) AS incident_count,
    sum(count(*)) OVER () AS total
  FROM ({TIMESTAMP_FEATURES_SQL}) GROUP BY 1, 2, 3
)
ORDER BY 1 NULLS LAST, 2 NULLS LAST, 3 NULLS LAST
"""
