"""Bursts: runs of collisions in one area that follow each other closely."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A run ends where the next collision comes this many minutes later, or more.
GAP_MINUTES = 30


def _current_times(incidents: DataFrame) -> DataFrame:
    """Newest versions of each report with a full time: ``dr_number``, ``area_name``, ``occurred_at``."""
    clock = F.col("time_occurred")
    hour, minute = F.floor(clock / 100).cast("int"), (clock % 100).cast("int")
    timed = clock.between(0, 2359) & (minute <= 59) & F.col("area_name").isNotNull()
    occurred_at = F.col("occurred_date").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), hour, minute)
    place = F.when(timed & F.col("occurred_date").isNotNull(), F.struct("area_name", occurred_at.alias("occurred_at")))
    by_arrival = incidents.where("dr_number IS NOT NULL").groupBy("dr_number", "ingest_ts").agg(
        F.collect_set(place).alias("places")
    )
    newest = by_arrival.groupBy("dr_number").agg(
        F.max_by("places", F.struct(F.col("ingest_ts").isNotNull(), "ingest_ts")).alias("places")
    )
    return newest.select("dr_number", F.inline("places"))


def collision_bursts(incidents: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Runs of at least two reports in an area: area_name, burst_start, burst_end, reports.

    Each collision comes less than ``gap_minutes`` after the one before it. Runs are found
    over the different minutes of an area, whose number the calendar bounds however many reports
    there are; the reports are then counted by joining them to the run of their minute.
    """
    times = _current_times(incidents)
    in_order = Window.partitionBy("area_name").orderBy("occurred_at")
    since_last = F.col("occurred_at") - F.lag("occurred_at").over(in_order)
    opens = F.coalesce(since_last >= F.make_dt_interval(mins=F.lit(gap_minutes)), F.lit(True))
    minutes = times.select("area_name", "occurred_at").distinct().withColumn("opens", opens)
    latest_start = F.max(F.when(F.col("opens"), F.col("occurred_at"))).over(in_order)
    runs = minutes.select("area_name", "occurred_at", latest_start.alias("burst_start"))
    return (
        times.join(runs, ["area_name", "occurred_at"])
        .groupBy("area_name", "burst_start")
        .agg(F.max("occurred_at").alias("burst_end"), F.count_distinct("dr_number").alias("reports"))
        .where("reports > 1")
    )


# DuckDB SQL for the bursts over the incidents.
COLLISION_BURSTS_SQL = """
SELECT area_name, min(occurred_at) AS burst_start, max(occurred_at) AS burst_end, count(DISTINCT dr_number) AS reports
FROM (
  SELECT *, sum(opens) OVER (PARTITION BY area_name ORDER BY occurred_at) AS run FROM (
    SELECT *, CASE WHEN occurred_at - lag(occurred_at) OVER (PARTITION BY area_name ORDER BY occurred_at) < INTERVAL 30 MINUTE
      THEN 0 ELSE 1 END AS opens
    FROM (
      SELECT dr_number, area_name,
        CAST(occurred_date AS TIMESTAMP) + to_minutes(CAST(time_occurred // 100 * 60 + time_occurred % 100 AS BIGINT)) AS occurred_at
      FROM (
        SELECT *, rank() OVER (PARTITION BY dr_number ORDER BY ingest_ts DESC NULLS LAST) AS age
        FROM incidents WHERE dr_number IS NOT NULL
      )
      WHERE age = 1 AND area_name IS NOT NULL AND occurred_date IS NOT NULL
        AND time_occurred BETWEEN 0 AND 2359 AND time_occurred % 100 <= 59
    )
  )
)
GROUP BY area_name, run HAVING count(DISTINCT dr_number) > 1
"""
