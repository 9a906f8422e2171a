"""The shared base aggregate from which every count report can be summed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from roadlens.operators.frequency import count_by

CUBE_KEYS = ["area_name", "year", "month", "day_of_week", "hour"]


def report_cube(incidents: DataFrame) -> DataFrame:
    """Incidents per (area, year, month, weekday, hour); NULLs are values.

    The cube has at most areas x months x 7 x 25 rows however many incidents
    there are, so jobs that need several count reports persist it once and sum
    it instead of scanning the incidents again.
    """
    return count_by(incidents, CUBE_KEYS)


REPORT_CUBE_SQL = """
SELECT area_name, year, month, day_of_week, hour, count(*) AS incident_count
FROM incidents GROUP BY ALL
"""
