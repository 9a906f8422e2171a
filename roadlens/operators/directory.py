"""Joins with the area and district reference directories.

Incident counts are aggregated by the join key before they meet a directory,
so the join handles one row per key instead of one row per incident. The
directories are small, fixed lists; Spark's size-checked automatic broadcast
(``spark.sql.autoBroadcastJoinThreshold``, re-checked at run time by adaptive
execution) ships them to the tasks instead of shuffling the incidents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions.text import strip_unicode
from roadlens.operators.frequency import busiest_first, count_by, top_k


def enrich_areas(incidents: DataFrame, areas: DataFrame) -> DataFrame:
    """Incidents with their directory name and bureau; unknown or NULL area ids drop out."""
    directory = areas.select("area_id", F.col("area_name").alias("directory_name"), "bureau")
    return incidents.join(directory, "area_id", "inner").select(
        "dr_number", "area_id", "occurred_date", "hour", "directory_name", "bureau"
    )


def bureau_summary(incidents: DataFrame, areas: DataFrame) -> DataFrame:
    """Matched incidents and distinct matched areas per bureau, busiest first."""
    per_area = count_by(incidents.where(F.col("area_id").isNotNull()), ["area_id"])
    return (
        per_area.join(areas.select("area_id", "bureau"), "area_id", "inner")
        .groupBy("bureau")
        .agg(
            F.sum("incident_count").cast("long").alias("incident_count"),
            F.count_distinct("area_id").alias("areas"),
        )
        .orderBy(F.col("incident_count").desc(), F.col("bureau"))
    )


def spelling_key(c):
    """Comparison key for area spellings: whitespace-stripped and upper-cased."""
    return F.upper(strip_unicode(c))


def area_name_lookup(areas: DataFrame) -> DataFrame:
    """``(key, canonical_name)`` for every directory name and alias."""
    names = F.array_union(F.array(F.col("area_name")), F.coalesce(F.col("aliases"), F.array()))
    return (
        areas.select(F.col("area_name").alias("canonical_name"), F.explode(names).alias("spelling"))
        .select(spelling_key(F.col("spelling")).alias("key"), "canonical_name")
        .groupBy("key")
        .agg(F.min("canonical_name").alias("canonical_name"))
    )


def area_spellings(raw: DataFrame, areas: DataFrame) -> DataFrame:
    """Each distinct raw area-name spelling, its row count and the canonical area it means."""
    spellings = count_by(raw.where(F.col("area_name").isNotNull()), ["area_name"], name="rows")
    return (
        spellings.withColumn("key", spelling_key(F.col("area_name")))
        .join(area_name_lookup(areas), "key", "left")
        .select(F.col("area_name").alias("raw_name"), "rows", "canonical_name")
        .orderBy(F.col("rows").desc(), "raw_name")
    )


def district_hotspots(incidents: DataFrame, districts: DataFrame, k: int = 25) -> DataFrame:
    """The ``k`` reporting districts with most incidents, with area and centre point."""
    per_district = count_by(
        incidents.where(F.col("reporting_district").isNotNull()), ["reporting_district"]
    ).withColumnRenamed("reporting_district", "district_id")
    joined = per_district.join(
        districts.select("district_id", "area_id", "centroid_lat", "centroid_lon"),
        "district_id",
        "inner",
    ).select("district_id", "area_id", "centroid_lat", "centroid_lon", "incident_count")
    return top_k(joined, busiest_first("incident_count", "district_id"), k)


# DuckDB SQL for the joins, over the processed incidents.
ENRICH_AREAS_SQL = """
SELECT i.dr_number, i.area_id, i.occurred_date, i.hour, a.area_name AS directory_name, a.bureau
FROM incidents i JOIN area_directory a ON i.area_id = a.area_id
"""

BUREAU_SUMMARY_SQL = """
SELECT a.bureau, count(*) AS incident_count, count(DISTINCT i.area_id) AS areas
FROM incidents i JOIN area_directory a ON i.area_id = a.area_id
GROUP BY a.bureau ORDER BY incident_count DESC, a.bureau
"""

DISTRICT_HOTSPOTS_SQL = """
SELECT d.district_id, d.area_id, d.centroid_lat, d.centroid_lon, count(*) AS incident_count
FROM incidents i JOIN district_directory d ON i.reporting_district = d.district_id
GROUP BY ALL ORDER BY incident_count DESC, d.district_id LIMIT 25
"""
