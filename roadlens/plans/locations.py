"""Location reports: per-address statistics, congestion, areas and hotspots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.dates import RUSH_HOURS
from roadlens.functions.numbers import ratio_half_up
from roadlens.operators.frequency import (
    busiest_first,
    count_by,
    rank_by_count,
    top_k,
    total_of,
    with_percentage,
)

# Minimum incidents for a location to be reported, and for it to count as congested.
MIN_SUPPORT = 5
CONGESTION_THRESHOLD = 50


def location_stats(
    incidents: DataFrame,
    location: str = "address",
    min_count: int = MIN_SUPPORT,
    weight: str | None = None,
) -> DataFrame:
    """Per-location counts for locations with at least ``min_count`` incidents.

    ``percentage`` is the share of all incidents, including those of locations
    below the cut. NULL locations form a group. Busiest first. The counts are
    checkpointed, so the total does not read the incidents again.
    """
    counts = count_by(incidents, [location], timed_col="hour", weight=weight).checkpoint()
    total = total_of(counts)
    return (
        with_percentage(counts.where(F.col("incident_count") >= min_count), total)
        .select(location, "incident_count", "timed_count", "percentage")
        .orderBy(*busiest_first("incident_count", location))
    )


def congested_locations(
    incidents: DataFrame, location: str = "address", threshold: int = CONGESTION_THRESHOLD
) -> DataFrame:
    """Locations with at least ``threshold`` incidents, as in :func:`location_stats`."""
    return location_stats(incidents, location, min_count=max(threshold, MIN_SUPPORT))


def congestion_summary(incidents: DataFrame, location: str = "address") -> DataFrame:
    """How many locations reach minimum support and how many are congested."""
    counts = count_by(incidents, [location])
    return counts.agg(
        F.count_if(F.col("incident_count") >= MIN_SUPPORT).alias("supported_locations"),
        F.count_if(F.col("incident_count") >= CONGESTION_THRESHOLD).alias("congested_locations"),
    )


def top_areas(incidents: DataFrame, k: int = 20, weight: str | None = None) -> DataFrame:
    """The ``k`` areas with most incidents; ties by name."""
    counts = count_by(incidents.where(F.col("area_name").isNotNull()), ["area_name"], weight=weight)
    return top_k(counts, busiest_first("incident_count", "area_name"), k)


def rank_locations(incidents: DataFrame) -> DataFrame:
    """Every area with rank, dense rank and row number by incident count."""
    counts = count_by(incidents.where(F.col("area_name").isNotNull()), ["area_name"])
    return rank_by_count(counts, "incident_count", "area_name").orderBy("row_no")


def rush_hour_hotspots(
    incidents: DataFrame, hours: tuple[int, ...] = RUSH_HOURS, weight: str | None = None
) -> DataFrame:
    """Incidents per (area, hour) within the given hours, busiest first.

    The hour filter is applied before grouping, so it reaches the scan of the
    processed table.
    """
    rush = incidents.where(F.col("hour").isin(*hours))
    return count_by(rush, ["area_name", "hour"], weight=weight).orderBy(
        *busiest_first("incident_count", "area_name", "hour")
    )


def top_hotspots(incidents: DataFrame, k: int = 30, weight: str | None = None) -> DataFrame:
    """The ``k`` busiest (area, hour) pairs over all hours; NULL keys left out."""
    known = incidents.where(F.col("area_name").isNotNull() & F.col("hour").isNotNull())
    return top_k(
        count_by(known, ["area_name", "hour"], weight=weight),
        busiest_first("incident_count", "area_name", "hour"),
        k,
    )


def top_hours_per_area(incidents: DataFrame, k: int = 3) -> DataFrame:
    """Each area's ``k`` busiest hours, numbered by ``hour_rank``.

    The ranking window is partitioned by area over (area, hour) counts, which
    hold at most 24 rows per area whatever the input size.
    """
    known = incidents.where(F.col("area_name").isNotNull() & F.col("hour").isNotNull())
    w = Window.partitionBy("area_name").orderBy(F.col("incident_count").desc(), F.col("hour"))
    return (
        count_by(known, ["area_name", "hour"])
        .withColumn("hour_rank", F.row_number().over(w).cast("int"))
        .where(F.col("hour_rank") <= k)
        .select("area_name", "hour_rank", "hour", "incident_count")
        .orderBy("area_name", "hour_rank")
    )


def rush_share_by_area(incidents: DataFrame) -> DataFrame:
    """Per area: incidents, rush-hour incidents and their share, highest share first."""
    return (
        incidents.where(F.col("area_name").isNotNull())
        .groupBy("area_name")
        .agg(
            F.count(F.lit(1)).alias("incident_count"),
            F.count_if(F.col("is_rush") == 1).alias("rush_count"),
        )
        .withColumn(
            "rush_percentage",
            ratio_half_up(F.col("rush_count"), F.col("incident_count"), scale=2, factor=100),
        )
        .orderBy(F.col("rush_percentage").desc(), F.col("area_name"))
    )


def _pct_sql(num: str, den: str) -> str:
    return f"CAST(({num} * 20000 + {den}) // (2 * {den}) AS DOUBLE) / 100"


LOCATION_STATS_SQL = f"""
SELECT address, incident_count, timed_count, {_pct_sql("incident_count", "total")} AS percentage
FROM (
  SELECT address, count(*) AS incident_count, count(hour) AS timed_count,
    sum(count(*)) OVER () AS total
  FROM incidents GROUP BY address
)
WHERE incident_count >= 5
ORDER BY incident_count DESC, address ASC NULLS LAST
"""

CONGESTED_LOCATIONS_SQL = f"""
SELECT * FROM ({LOCATION_STATS_SQL}) WHERE incident_count >= 50
ORDER BY incident_count DESC, address ASC NULLS LAST
"""

CONGESTION_SUMMARY_SQL = """
SELECT CAST(count(*) FILTER (WHERE n >= 5) AS BIGINT) AS supported_locations,
  CAST(count(*) FILTER (WHERE n >= 50) AS BIGINT) AS congested_locations
FROM (SELECT address, count(*) AS n FROM incidents GROUP BY address)
"""

TOP_AREAS_SQL = """
SELECT area_name, count(*) AS incident_count FROM incidents
WHERE area_name IS NOT NULL GROUP BY area_name
ORDER BY incident_count DESC, area_name LIMIT 20
"""

RANK_LOCATIONS_SQL = """
SELECT area_name, incident_count,
  CAST(rank() OVER (ORDER BY incident_count DESC) AS INTEGER) AS rank_no,
  CAST(dense_rank() OVER (ORDER BY incident_count DESC) AS INTEGER) AS dense_rank_no,
  CAST(row_number() OVER (ORDER BY incident_count DESC, area_name) AS INTEGER) AS row_no
FROM (SELECT area_name, count(*) AS incident_count FROM incidents
      WHERE area_name IS NOT NULL GROUP BY area_name)
ORDER BY row_no
"""

RUSH_HOUR_HOTSPOTS_SQL = """
SELECT area_name, hour, count(*) AS incident_count FROM incidents
WHERE hour IN (7, 8, 9, 16, 17, 18) GROUP BY area_name, hour
ORDER BY incident_count DESC, area_name ASC NULLS LAST, hour ASC NULLS LAST
"""

TOP_HOTSPOTS_SQL = """
SELECT area_name, hour, count(*) AS incident_count FROM incidents
WHERE area_name IS NOT NULL AND hour IS NOT NULL GROUP BY area_name, hour
ORDER BY incident_count DESC, area_name, hour LIMIT 30
"""

TOP_HOURS_PER_AREA_SQL = """
SELECT area_name, hour_rank, hour, incident_count FROM (
  SELECT area_name, hour, count(*) AS incident_count,
    CAST(row_number() OVER (PARTITION BY area_name ORDER BY count(*) DESC, hour) AS INTEGER) AS hour_rank
  FROM incidents WHERE area_name IS NOT NULL AND hour IS NOT NULL
  GROUP BY area_name, hour
) WHERE hour_rank <= 3
ORDER BY area_name, hour_rank
"""

RUSH_SHARE_BY_AREA_SQL = f"""
SELECT area_name, incident_count, rush_count, {_pct_sql("rush_count", "incident_count")} AS rush_percentage
FROM (
  SELECT area_name, count(*) AS incident_count,
    CAST(count(*) FILTER (WHERE is_rush = 1) AS BIGINT) AS rush_count
  FROM incidents WHERE area_name IS NOT NULL GROUP BY area_name
)
ORDER BY rush_percentage DESC, area_name
"""
