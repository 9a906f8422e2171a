"""Selections of incidents: a period/hour/area filter and a keyed 10% sample."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from roadlens.operators.selection import filter_period, keyed_sample

# The standard period report: morning rush of 2019 in two areas.
PERIOD_START = dt.date(2019, 1, 1)
PERIOD_END = dt.date(2019, 12, 31)
PERIOD_HOURS = (7, 9)
PERIOD_AREAS = ("GRANITE HILL", "ALDER BAY")

# Sample share and seed of the reproducible sample.
SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 42

SELECTED_COLUMNS = ["dr_number", "occurred_date", "hour", "area_name"]


def morning_rush_2019(incidents: DataFrame) -> DataFrame:
    """Incidents of 2019 between 07:00 and 09:59 in the two standard areas, copies kept."""
    return filter_period(
        incidents, PERIOD_START, PERIOD_END, PERIOD_HOURS, PERIOD_AREAS
    ).select(*SELECTED_COLUMNS)


def sample_incidents(incidents: DataFrame) -> DataFrame:
    """The reproducible 10% sample of incidents by report number (seed 42)."""
    return keyed_sample(incidents, SAMPLE_FRACTION, SAMPLE_SEED).select(*SELECTED_COLUMNS)


FILTER_PERIOD_SQL = """
SELECT dr_number, occurred_date, hour, area_name FROM incidents
WHERE occurred_date BETWEEN DATE '2019-01-01' AND DATE '2019-12-31'
  AND hour BETWEEN 7 AND 9 AND area_name IN ('GRANITE HILL', 'ALDER BAY')
"""

KEYED_SAMPLE_SQL = """
SELECT dr_number, occurred_date, hour, area_name FROM incidents
WHERE dr_number IS NOT NULL
  AND CAST(('0x' || left(md5('42:' || CAST(dr_number AS VARCHAR)), 8)) AS UBIGINT) < 0.1 * 4294967296
"""
