"""Collisions that follow another one nearby, a sign of crashes caused by earlier crashes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.operators.spatial import distance_m, earth_axes, usable_geocode

NEARBY_M = 500
FOLLOWING_MINUTES = 120


def placed_versions(incidents: DataFrame) -> DataFrame:
    """Minute and place of every version of each report: dr_number, ingest_ts, minute, lat and lon.

    ``minute`` counts from 1970. All three are null where one of them is unknown.
    """
    clock = F.col("time_occurred")
    known = (
        F.col("occurred_date").isNotNull()
        & clock.between(0, 2359)
        & (clock % 100 <= 59)
        & usable_geocode(F.col("latitude"), F.col("longitude"))
    )
    minute = F.unix_date("occurred_date").cast("long") * 1440 + F.floor(clock / 100) * 60 + clock % 100
    return (
        incidents.where(F.col("dr_number").isNotNull())
        .select(
            "dr_number",
            "ingest_ts",
            F.when(known, minute).alias("minute"),
            F.when(known, F.radians("latitude")).alias("lat"),
            F.when(known, F.radians("longitude")).alias("lon"),
        )
        .distinct()
    )


def current_collisions(incidents: DataFrame) -> DataFrame:
    """Minute and place of each report's current version, where both are known.

    Versions that arrived at the same time all count.
    """
    newest_first = Window.partitionBy("dr_number").orderBy(F.col("ingest_ts").desc_nulls_last())
    return (
        placed_versions(incidents)
        .withColumn("_rank", F.rank().over(newest_first))
        .where((F.col("_rank") == 1) & F.col("minute").isNotNull())
        .select("dr_number", "minute", "lat", "lon")
    )


def following_pairs(
    later: DataFrame, earlier: DataFrame, metres: int = NEARBY_M, minutes: int = FOLLOWING_MINUTES, least: int = 1
) -> DataFrame:
    """Each row of ``later`` with each row of ``earlier`` that it follows.

    Columns of ``earlier`` get the prefix ``earlier_``; ``gap`` is the time between the two in
    minutes, from ``least`` (below 0 to find rows of ``later`` that come first too) to ``minutes``. Space (as cubes around the earth's centre, so no longitude is special) and time are
    cut into cells. A collision lies in one cell and is looked for from every cell that
    its reach touches, so an equi-join on cells finds each pair once. ``earlier`` is copied for
    that and should be the smaller side.
    """
    cube, slot = 4.0 * metres, 2 * (minutes - least + 1)
    lat, lon = F.col("lat"), F.col("lon")
    axes = earth_axes(lat, lon)
    placed = later.select(
        "*",
        *[F.floor(place / cube).alias(axis) for axis, place in axes.items()],
        F.floor(F.col("minute") / slot).alias("slot"),
    )
    reaching = earlier.select(*[F.col(name).alias(f"earlier_{name}") for name in earlier.columns], *[
        # One metre more than the reach, for rounding.
        F.sequence(F.floor((place - metres - 1) / cube), F.floor((place + metres + 1) / cube)).alias(axis)
        for axis, place in axes.items()
    ], F.sequence(F.floor((F.col("minute") + least) / slot), F.floor((F.col("minute") + minutes) / slot)).alias("slot"))
    for part in (*axes, "slot"):
        reaching = reaching.withColumn(part, F.explode(part))
    near = distance_m(F.col("earlier_lat"), F.col("earlier_lon"), lat, lon) <= metres
    return (
        placed.join(reaching, [*axes, "slot"])
        .withColumn("gap", F.col("minute") - F.col("earlier_minute"))
        .where((F.col("dr_number") != F.col("earlier_dr_number")) & F.col("gap").between(least, minutes) & near)
        .drop(*axes, "slot")
    )


def count_followed(pairs: DataFrame) -> DataFrame:
    """How many reports each one follows, and how soon it followed the last of them."""
    return pairs.groupBy("dr_number").agg(
        F.count_distinct("earlier_dr_number").alias("earlier_reports"),
        F.min("gap").cast("int").alias("minutes_after"),
    )


def secondary_collisions(
    incidents: DataFrame, metres: int = NEARBY_M, minutes: int = FOLLOWING_MINUTES
) -> DataFrame:
    """Reports that follow others within ``minutes`` and ``metres``, with how many and how soon."""
    found = current_collisions(incidents)
    return count_followed(following_pairs(found, found, metres, minutes))


# DuckDB SQL for the following collisions, comparing all pairs of a two-hour range.
SECONDARY_COLLISIONS_SQL = """
SELECT * FROM (
  WITH placed AS (
    SELECT dr_number, latitude, longitude,
      occurred_date + to_minutes(CAST(time_occurred // 100 * 60 + time_occurred % 100 AS BIGINT)) AS occurred_at
    FROM (
      SELECT *, rank() OVER (PARTITION BY dr_number ORDER BY ingest_ts DESC NULLS LAST) AS version
      FROM incidents WHERE dr_number IS NOT NULL
    )
    WHERE version = 1 AND occurred_date IS NOT NULL AND time_occurred BETWEEN 0 AND 2359
      AND time_occurred % 100 <= 59 AND NOT isnan(latitude) AND NOT isnan(longitude)
      AND NOT (latitude = 0 AND longitude = 0)
  )
  SELECT b.dr_number, count(DISTINCT a.dr_number) AS earlier_reports,
    CAST(min(date_diff('minute', a.occurred_at, b.occurred_at)) AS INTEGER) AS minutes_after
  FROM placed a JOIN placed b
    ON b.occurred_at > a.occurred_at AND b.occurred_at <= a.occurred_at + INTERVAL 120 MINUTE
  WHERE a.dr_number <> b.dr_number
    AND 6371000 * acos(least(1, sin(radians(a.latitude)) * sin(radians(b.latitude))
      + cos(radians(a.latitude)) * cos(radians(b.latitude)) * cos(radians(b.longitude - a.longitude)))) <= 500
  GROUP BY b.dr_number
)
"""
