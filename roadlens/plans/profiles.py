"""Who, what and where: report types, victims, premises and circumstance codes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.numbers import percent_half_up
from roadlens.functions.text import UNICODE_SPACE_CLASS
from roadlens.operators.frequency import count_by


def _share_within(*keys: str) -> Column:
    """Each row's share of its group's incidents, over a table of counts."""
    return percent_half_up(F.col("incident_count"), F.sum("incident_count").over(Window.partitionBy(*keys)))


def crash_type_by_area(incidents: DataFrame) -> DataFrame:
    """Incidents per area and year by report type, with each type's share.

    A type is described by the text found most often with its code.
    """
    counts = count_by(incidents, ["area_name", "year", "crime_code", "crime_desc"], name="n").checkpoint()
    texts = count_by(counts.dropna(subset=["crime_code", "crime_desc"]), ["crime_code", "crime_desc"], weight="n")
    usual = texts.groupBy("crime_code").agg(
        F.min_by("crime_desc", F.struct(-F.col("incident_count"), "crime_desc")).alias("crime_desc")
    )
    by_type = count_by(counts.dropna(subset=["area_name", "year"]), ["area_name", "year", "crime_code"], weight="n")
    return (
        by_type.withColumn("percentage", _share_within("area_name", "year"))
        .join(usual, "crime_code", "left")
        .select("area_name", "year", "crime_code", "crime_desc", "incident_count", "percentage")
    )


def victim_profile(incidents: DataFrame) -> DataFrame:
    """Incidents per area by victim sex and ten-year age band; null means unknown."""
    age = F.col("victim_age")
    band = F.when((age > 0) & (age != 99), F.floor(age / 10) * 10).cast("int")
    named = incidents.where(F.col("area_name").isNotNull())
    return count_by(named.withColumn("age_band", band), ["area_name", "victim_sex", "age_band"])


def premise_mix(incidents: DataFrame) -> DataFrame:
    """Incidents per premise and hour band, with each band's share of the premise."""
    hour = F.col("hour")
    band = (
        F.when(hour.between(7, 9), "morning_rush")
        .when(hour.between(10, 15), "midday")
        .when(hour.between(16, 18), "evening_rush")
        .otherwise("night")
    )
    used = incidents.dropna(subset=["premise_desc", "hour"]).withColumn("hour_band", band)
    return count_by(used, ["premise_desc", "hour_band"]).withColumn("percentage", _share_within("premise_desc"))


def mo_code_frequency(incidents: DataFrame) -> DataFrame:
    """Appearances of each circumstance code, per area and in all."""
    codes = incidents.select(
        "area_name", F.explode(F.split("mo_codes", f"{UNICODE_SPACE_CLASS}+")).alias("mo_code")
    ).where("mo_code <> ''")
    total = F.sum("appearances").over(Window.partitionBy("mo_code"))
    return count_by(codes, ["mo_code", "area_name"], name="appearances").withColumn("total_appearances", total)


# DuckDB SQL for the reports above, over ``incidents``.
CRASH_TYPE_BY_AREA_SQL = """
SELECT area_name, year, c.crime_code, crime_desc, incident_count,
  CAST((incident_count * 20000 + total) // (2 * total) AS DOUBLE) / 100 AS percentage
FROM (
  SELECT area_name, year, crime_code, count(*) AS incident_count,
    sum(count(*)) OVER (PARTITION BY area_name, year) AS total
  FROM incidents WHERE area_name IS NOT NULL AND year IS NOT NULL GROUP BY 1, 2, 3
) c
LEFT JOIN (
  SELECT crime_code, crime_desc, row_number() OVER (PARTITION BY crime_code ORDER BY count(*) DESC, crime_desc) AS place
  FROM incidents WHERE crime_code IS NOT NULL AND crime_desc IS NOT NULL GROUP BY 1, 2
) t ON c.crime_code = t.crime_code AND place = 1
"""

VICTIM_PROFILE_SQL = """
SELECT area_name, victim_sex,
  CAST(CASE WHEN victim_age > 0 AND victim_age <> 99 THEN victim_age // 10 * 10 END AS INTEGER) AS age_band,
  count(*) AS incident_count
FROM incidents WHERE area_name IS NOT NULL GROUP BY 1, 2, 3
"""

PREMISE_MIX_SQL = """
SELECT premise_desc, hour_band, incident_count,
  CAST((incident_count * 20000 + total) // (2 * total) AS DOUBLE) / 100 AS percentage
FROM (
  SELECT premise_desc, CASE WHEN hour IN (7, 8, 9) THEN 'morning_rush' WHEN hour IN (16, 17, 18) THEN 'evening_rush'
      WHEN hour BETWEEN 10 AND 15 THEN 'midday' ELSE 'night' END AS hour_band,
    count(*) AS incident_count, sum(count(*)) OVER (PARTITION BY premise_desc) AS total
  FROM incidents WHERE premise_desc IS NOT NULL AND hour IS NOT NULL GROUP BY 1, 2
)
"""

MO_CODE_FREQUENCY_SQL = f"""
SELECT mo_code, area_name, count(*) AS appearances,
  CAST(sum(count(*)) OVER (PARTITION BY mo_code) AS BIGINT) AS total_appearances
FROM (
  SELECT area_name, unnest(regexp_split_to_array(mo_codes, '{UNICODE_SPACE_CLASS}+')) AS mo_code
  FROM incidents WHERE mo_codes IS NOT NULL
) WHERE mo_code <> '' GROUP BY 1, 2
"""
