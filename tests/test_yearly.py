"""The processed table stored by year: equal to cleaning everything, one year replaced at a time."""

import os

import pytest
from pyspark.sql import functions as F

from roadlens import queries
from roadlens.plans import yearly
from roadlens.plans.incidents import clean_incidents
from roadlens.sources import tables
from tests.oracle import assert_matches


def _rows(df):
    return sorted(map(str, df.collect()))


def _files(table):
    return {
        os.path.join(folder, name): os.stat(os.path.join(folder, name)).st_mtime_ns
        for folder, _, names in os.walk(table)
        for name in names
    }


@pytest.mark.parametrize("where", ["small_dir", "odd_dir"])
def test_loads_add_up_to_the_cleaned_table(spark, request, scratch, where):
    raw = tables.collision_reports(spark, request.getfixturevalue(where))
    table = f"{scratch}/table"
    late = F.coalesce(F.col("ingest_ts") >= F.lit("2025-01-01").cast("timestamp_ntz"), F.lit(False))
    for load in (raw.where(~late), raw.where(late), raw.where(late), raw):
        yearly.add_reports(load, table)
        if load is not raw:
            files = _files(table)
    assert _rows(yearly.read_by_year(spark, table)) == _rows(clean_incidents(raw))
    assert files.items() <= _files(table).items()


def test_a_load_replaces_only_the_years_it_adds_to(spark, small_dir, scratch):
    raw = tables.collision_reports(spark, small_dir)
    table = f"{scratch}/table"
    one_year = F.col("date_occurred").contains("2021") & (F.col("dr_number") % 2 == 0)
    yearly.add_reports(raw.where(~F.coalesce(one_year, F.lit(False))), table)
    before = set(yearly.read_by_year(spark, table).inputFiles())
    added = yearly.add_reports(raw.where(one_year), table)
    assert [r[0] for r in added.select("year").distinct().collect()] == [2021]
    after = set(yearly.read_by_year(spark, table).inputFiles())
    assert after != before and all("year=2021" in path for path in before ^ after)
    # A repeated load adds no files to the table.
    assert yearly.add_reports(raw.where(one_year), table).count() == 0
    assert set(yearly.read_by_year(spark, table).inputFiles()) == after


def test_one_year_report_reads_one_year(spark, small_dir, scratch):
    yearly.add_reports(tables.collision_reports(spark, small_dir), f"{scratch}/table")
    report = yearly.read_by_year(spark, f"{scratch}/table").where("year = 2021").groupBy("month").count()
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan
    assert report.count() == 12


@pytest.mark.parametrize("where", ["small_dir", "odd_dir"])
def test_summary_of_the_second_load(spark, request, where):
    data_dir = request.getfixturevalue(where)
    later = "ingest_ts >= TIMESTAMP '2025-01-01'"
    assert_matches(queries.processed_by_year(spark, data_dir), data_dir, yearly.load_summary_sql(later))


def test_an_empty_load_makes_an_empty_table(spark, small_dir, scratch):
    none = tables.collision_reports(spark, small_dir).where("false")
    assert yearly.add_reports(none, f"{scratch}/table").count() == 0
    assert yearly.read_by_year(spark, f"{scratch}/table").count() == 0
