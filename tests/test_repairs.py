"""Repaired locations, report history, follow-up collisions and the CSV report job."""

from __future__ import annotations

import csv
import glob

import pytest
from pyspark.sql import functions as F

from roadlens import queries
from roadlens.operators.versions import version_history, version_rows
from roadlens.plans import followups, incremental, jobs, quality, repairs
from roadlens.plans.incidents import with_incidents
from roadlens.sources import tables
from tests.oracle import assert_matches

REPORTS = [
    (queries.repair_locations, with_incidents(repairs.REPAIR_LOCATIONS_SQL)),
    (queries.report_history, incremental.REPORT_HISTORY_SQL),
    (queries.secondary_collisions, with_incidents(followups.SECONDARY_COLLISIONS_SQL)),
]


@pytest.mark.parametrize("where", ["medium_dir", "odd_dir"])
@pytest.mark.parametrize("query,sql", REPORTS, ids=[r[0].__name__ for r in REPORTS])
def test_report_matches_sql(spark, request, where, query, sql):
    data_dir = request.getfixturevalue(where)
    assert_matches(query(spark, data_dir), data_dir, sql)


def test_follow_ups_by_hand(spark):
    columns = (
        "dr_number long, ingest_ts timestamp_ntz, occurred_date date, time_occurred int, latitude double, longitude double"
    )
    rows = [
        (1, "2020-01-01", 2350, 34.0, 180.0),
        (2, "2020-01-02", 10, 34.0, -179.9999),  # 20 minutes later, across midnight and the date line
        (3, "2020-01-02", 150, 34.0, 180.0),  # exactly two hours after 1
        (4, "2020-01-02", 151, 34.0, 180.0),  # too late for 1
        (5, "2020-01-02", 20, 34.01, 180.0),  # more than a kilometre away
        (6, "2020-01-02", 15, 0.0, 0.0),  # no geocode
        (7, "2020-01-02", 1075, 34.0, 180.0),  # no such minute
    ]
    incidents = spark.createDataFrame(
        [(n, None, None, clock, lat, lon) for n, _, clock, lat, lon in rows], columns
    ).withColumn("occurred_date", F.when(F.col("dr_number") == 1, "2020-01-01").otherwise("2020-01-02").cast("date"))
    found = followups.secondary_collisions(incidents.unionByName(incidents)).orderBy("dr_number").collect()
    assert [tuple(row) for row in found] == [(2, 1, 20), (3, 2, 100), (4, 2, 1)]


def test_later_arrivals_only_close_versions(spark, small_dir):
    raw = tables.collision_reports(spark, small_dir)
    before = version_history(version_rows(raw.where("ingest_ts < timestamp_ntz'2019-01-01'")))
    after = version_history(version_rows(raw.where("ingest_ts is not null")))
    assert before.count() > 0
    assert before.drop("valid_to").exceptAll(after.drop("valid_to")).count() == 0


def test_validation_keeps_every_row_in_one_of_two_tables(spark, small_dir, scratch):
    raw = tables.collision_reports(spark, small_dir)
    directories = tables.area_directory(spark, small_dir), tables.district_directory(spark, small_dir)
    quality.validate_and_quarantine(raw, *directories, f"{scratch}/bad", f"{scratch}/good")
    bad, good = spark.read.parquet(f"{scratch}/bad").drop("failed_rules"), spark.read.parquet(f"{scratch}/good")
    both, rows = bad.unionAll(good), raw.dropna("all")
    assert bad.count() > 0 and good.count() > 0
    assert both.exceptAll(rows).count() == 0 and rows.exceptAll(both).count() == 0


def test_csv_reports_count_the_processed_rows(spark, small_dir, scratch):
    found = jobs.csv_report_job(tables.feed_lines(spark, small_dir), scratch).toPandas()
    table = spark.read.options(**jobs.CSV_OPTIONS).csv(f"{scratch}/processed").toPandas()
    hours = found[found.report == "hourly_distribution"]
    expected = table.groupby("hour", dropna=False).size()
    assert sorted(hours.incident_count) == sorted(expected)
    places = table.area_name.where(~table.area_name.isin(jobs.MISSING_TEXT)).groupby(table.area_name).size()
    stats = found[(found.report == "location_stats") & found.location.notna()]
    assert dict(zip(stats.location, stats.incident_count)) == {
        place: n for place, n in places.items() if n >= 5 and place not in jobs.MISSING_TEXT
    }
    assert found[found.report == "monthly_trend"].incident_count.sum() == len(table)
    for report, rows in found.groupby("report"):
        (file,) = glob.glob(f"{scratch}/reports/{report}/*.csv")
        with open(file, newline="") as lines:
            assert len(list(csv.DictReader(lines))) == len(rows)
