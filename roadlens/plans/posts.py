"""Where to station tow and rescue crews so that most collisions are close to one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions.numbers import percent_half_up
from roadlens.operators.spatial import distance_m, earth_axes, usable_geocode

POSTS = 10
REACH_M = 2000


def _on_the_globe(points: DataFrame, lat: str, lon: str) -> DataFrame:
    inside = F.col(lat).between(-90, 90) & F.col(lon).between(-180, 180)
    return points.where(inside & usable_geocode(F.col(lat), F.col(lon)))


def covering_centres(incidents: DataFrame, districts: DataFrame, metres: int = REACH_M) -> DataFrame:
    """Incidents counted by the set of district centres within ``metres``: ``centres``, ``n``.

    Incidents are counted by place before the join. A place lies in one cube of space and a
    centre is looked for from every cube that its reach touches, so the join is on equal cubes.
    There are only as many sets as the centres' circles cut the map into regions.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    places = _on_the_globe(incidents, "latitude", "longitude").groupBy("latitude", "longitude").agg(
        F.count("*").alias("n")
    )
    centre_lat, centre_lon = F.radians("centroid_lat"), F.radians("centroid_lon")
    centres = _on_the_globe(districts, "centroid_lat", "centroid_lon").select(
        "district_id", centre_lat.alias("centre_lat"), centre_lon.alias("centre_lon")
    )
    for axis, place in earth_axes(F.col("centre_lat"), F.col("centre_lon")).items():
        # One metre more than the reach, for rounding.
        first, last = (F.floor((place + way * (metres + 1)) / (2 * metres)) for way in (-1, 1))
        centres = centres.withColumn(axis, F.explode(F.sequence(first, last)))
    cubes = {axis: F.floor(place / (2 * metres)) for axis, place in earth_axes(lat, lon).items()}
    near = distance_m(lat, lon, F.col("centre_lat"), F.col("centre_lon")) <= metres
    return (
        places.withColumns(cubes)
        .join(centres, [*cubes], "left")
        .groupBy("latitude", "longitude", "n")
        .agg(F.sort_array(F.collect_set(F.when(near, F.col("district_id")))).alias("centres"))
        .groupBy("centres")
        .agg(F.sum("n").alias("n"))
    )


def response_posts(
    incidents: DataFrame, districts: DataFrame, posts: int = POSTS, metres: int = REACH_M
) -> DataFrame:
    """Posts in order of choice: post_no, district_id, area_id, new_incidents, covered_percentage.

    Each post is the centre with the most incidents within ``metres`` that no earlier post covers
    (on a tie the smallest ``district_id``). There are fewer than ``posts`` if nothing is left to
    cover. Each choice reads only the counted sets of centres, not the incidents.
    """
    sets = covering_centres(incidents, districts, metres).checkpoint()
    total = sets.agg(F.sum("n")).first()[0]
    chosen, covered, left = [], 0, sets
    while len(chosen) < posts:
        best = (
            left.select("n", F.explode("centres").alias("district_id"))
            .groupBy("district_id")
            .agg(F.sum("n").alias("n"))
            .orderBy(F.desc("n"), "district_id")
            .first()
        )
        if best is None:
            break
        covered += best["n"]
        chosen.append((len(chosen) + 1, best["district_id"], best["n"], covered))
        left = left.where(~F.array_contains("centres", best["district_id"]))
    found = incidents.sparkSession.createDataFrame(
        chosen, "post_no int, district_id int, new_incidents long, covered long"
    )
    areas = districts.groupBy("district_id").agg(F.min("area_id").alias("area_id"))
    return (
        found.join(areas, "district_id")
        .select(
            "post_no",
            "district_id",
            "area_id",
            "new_incidents",
            percent_half_up(F.col("covered"), F.lit(total)).alias("covered_percentage"),
        )
        .orderBy("post_no")
    )
