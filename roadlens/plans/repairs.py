"""Fill in missing areas and failed geocodes from the directories and from other reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions.text import UNICODE_SPACE_CLASS, collapse_spaces
from roadlens.operators.frequency import count_by
from roadlens.operators.spatial import usable_geocode


def _area_ids_by_name(areas: DataFrame) -> DataFrame:
    """``(_name, _named_id)`` for every directory name and alias, upper-cased."""
    names = F.array_append(F.coalesce("aliases", F.array()), F.col("area_name"))
    return (
        areas.select("area_id", F.explode(names).alias("name"))
        .groupBy(F.upper("name").alias("_name"))
        .agg(F.min("area_id").alias("_named_id"))
    )


def with_known_area(incidents: DataFrame, areas: DataFrame, districts: DataFrame) -> DataFrame:
    """Incidents with the area as recorded, else by its name, else that of the district.

    ``area_name`` becomes the directory's name. The centre of the district comes along
    as ``centroid_lat`` and ``centroid_lon``.
    """
    recorded = areas.select(F.col("area_id").alias("_recorded_id"))
    places = districts.select(
        F.col("district_id").alias("reporting_district"),
        F.col("area_id").alias("_district_area"),
        "centroid_lat",
        "centroid_lon",
    )
    return (
        incidents.join(recorded, F.col("area_id") == F.col("_recorded_id"), "left")
        .join(_area_ids_by_name(areas), F.col("area_name") == F.col("_name"), "left")
        .join(places, "reporting_district", "left")
        .withColumn("area_id", F.coalesce("_recorded_id", "_named_id", "_district_area"))
        .drop("area_name", "_recorded_id", "_named_id", "_name", "_district_area")
        .join(areas.select("area_id", "area_name"), "area_id", "left")
    )


def usual_geocodes(located: DataFrame) -> DataFrame:
    """The most frequent geocode of each address in an area; the smallest one on a tie."""
    known = located.where(F.col("address").isNotNull() & F.col("area_id").isNotNull())
    counts = count_by(known, ["address", "area_id", "latitude", "longitude"], name="n")
    return (
        counts.groupBy("address", "area_id")
        .agg(F.min(F.struct(-F.col("n"), "latitude", "longitude")).alias("usual"))
        .select("address", "area_id", "usual.latitude", "usual.longitude")
    )


def repair_locations(incidents: DataFrame, areas: DataFrame, districts: DataFrame) -> DataFrame:
    """Every incident with its repaired area and geocode.

    ``geocode_source`` says where the geocode comes from: ``reported``, the usual one of
    the same ``address``, the centre of the ``district``, or ``none``. Only incidents
    without a usable geocode are shuffled to look up their address.
    """
    rows = (
        with_known_area(incidents, areas, districts)
        .withColumn("address", collapse_spaces(F.col("address")))
        .select(
            "dr_number", "area_id", "area_name", "address", "latitude", "longitude", "centroid_lat", "centroid_lon"
        )
        .checkpoint()
    )
    usable = usable_geocode(F.col("latitude"), F.col("longitude"))
    located = rows.where(usable)
    by_address = F.col("latitude").isNotNull()
    repaired = (
        rows.where(~usable)
        .drop("latitude", "longitude")
        .join(usual_geocodes(located), ["address", "area_id"], "left")
        .withColumn(
            "geocode_source",
            F.when(by_address, "address").when(F.col("centroid_lat").isNotNull(), "district").otherwise("none"),
        )
        .withColumns(
            {
                "latitude": F.coalesce("latitude", "centroid_lat"),
                "longitude": F.coalesce("longitude", "centroid_lon"),
            }
        )
    )
    columns = ["dr_number", "area_id", "area_name", "latitude", "longitude", "geocode_source"]
    return located.withColumn("geocode_source", F.lit("reported")).select(*columns).unionByName(repaired.select(*columns))


# DuckDB SQL for the repaired incidents, over the processed incidents.
REPAIR_LOCATIONS_SQL = f"""
SELECT * FROM (
  WITH names AS (
    SELECT upper(name) AS name, min(area_id) AS area_id
    FROM (SELECT area_id, unnest(list_append(coalesce(aliases, []), area_name)) AS name FROM area_directory)
    GROUP BY 1
  ), placed AS (
    SELECT i.dr_number, coalesce(a.area_id, n.area_id, d.area_id) AS area_id,
      regexp_replace(i.address, '{UNICODE_SPACE_CLASS}+', ' ', 'g') AS address,
      i.latitude, i.longitude, d.centroid_lat, d.centroid_lon,
      coalesce(NOT isnan(i.latitude) AND NOT isnan(i.longitude)
        AND NOT (i.latitude = 0 AND i.longitude = 0), false) AS usable
    FROM incidents i
    LEFT JOIN area_directory a ON i.area_id = a.area_id
    LEFT JOIN names n ON i.area_name = n.name
    LEFT JOIN district_directory d ON i.reporting_district = d.district_id
  ), usual AS (
    SELECT address, area_id, latitude, longitude FROM placed WHERE usable
    GROUP BY address, area_id, latitude, longitude
    QUALIFY row_number() OVER (PARTITION BY address, area_id ORDER BY count(*) DESC, latitude, longitude) = 1
  )
  SELECT p.dr_number, p.area_id, a.area_name,
    CASE WHEN usable THEN p.latitude ELSE coalesce(u.latitude, centroid_lat) END AS latitude,
    CASE WHEN usable THEN p.longitude ELSE coalesce(u.longitude, centroid_lon) END AS longitude,
    CASE WHEN usable THEN 'reported' WHEN u.latitude IS NOT NULL THEN 'address'
      WHEN centroid_lat IS NOT NULL THEN 'district' ELSE 'none' END AS geocode_source
  FROM placed p
  LEFT JOIN usual u ON p.address = u.address AND p.area_id = u.area_id
  LEFT JOIN area_directory a ON p.area_id = a.area_id
)
"""
